WITH by_area AS (
    UNPIVOT (SELECT *, '8056' AS pais_c FROM standing_votes)
    ON pais_c, regiones_c, circ_senatorial_c, distritos_c, comunas_c, circ_electoral_c, locales_c
    INTO NAME code_column VALUE code
)
SELECT ronda, code_column[:-3] AS level, code, opcion, coalesce(sum(votos), 0)::BIGINT AS votos,
    count(*) AS n_tables, count(*) - count(by_area.votos) AS n_uncounted
FROM by_area GROUP BY ALL
