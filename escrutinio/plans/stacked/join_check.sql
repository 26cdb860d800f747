WITH results AS (
    SELECT ronda, circ_electoral_c, locales_c, [mesas_d] AS label, count(*) AS n
    FROM vote_rows WHERE coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación') GROUP BY ALL
), turnout AS (
    SELECT ronda, circ_electoral_c, locales_c, [mesa] AS label, count(*) AS n
    FROM turnout_rows WHERE mesa IS DISTINCT FROM 'TOTAL' GROUP BY ALL
)
SELECT ronda, circ_electoral_c, locales_c, label[1] AS mesa,
    CASE
        WHEN mesa IS NULL THEN 'null_label'
        WHEN turnout.n IS NULL THEN 'no_turnout'
        WHEN results.n IS NULL THEN 'no_results'
        WHEN turnout.n > 1 THEN 'many_turnout'
    END AS problem,
    coalesce(results.n, 0) AS n_results, coalesce(turnout.n, 0) AS n_turnout,
    if(mesa IS NULL, 0, n_results * n_turnout) AS n_joined
FROM results FULL JOIN turnout USING (ronda, circ_electoral_c, locales_c, label) WHERE problem IS NOT NULL
