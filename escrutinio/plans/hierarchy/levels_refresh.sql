SELECT ronda, election, cod_reg, w.reg, cod_cs, w.cs, cod_dis, w.dis, cod_com, w.com, cod_circ, w.circ,
    CASE
        WHEN count(c.cod_circ) = 0 THEN 'added'
        WHEN count(w.cod_circ) = 0 THEN 'removed'
        WHEN bool_and([w.reg, w.cs, w.dis, w.com, w.circ] IS NOT DISTINCT FROM [c.reg, c.cs, c.dis, c.com, c.circ])
            THEN 'unchanged'
        ELSE 'renamed'
    END AS change
FROM walked_units w FULL JOIN level_cache c USING (ronda, election, cod_reg, cod_cs, cod_dis, cod_com, cod_circ)
GROUP BY ALL
