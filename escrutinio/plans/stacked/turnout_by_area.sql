WITH by_area AS (
    SELECT *, unnest(['comunas', 'regiones', 'pais']) AS level, unnest([comunas_c, regiones_c, '8056']) AS code
    FROM standing_turnout WHERE electors IS NOT NULL AND voters IS NOT NULL
), by_type AS (
    SELECT *, unnest(['all', regexp_extract(mesa, '[VM]$')]) AS tipo_mesa FROM by_area
)
SELECT ronda, level, code, tipo_mesa, count(*) AS n_tables, sum(t.electors)::BIGINT AS electors,
    sum(t.voters)::BIGINT AS voters, sum(t.voters) / nullif(sum(t.electors), 0) AS turnout
FROM by_type t GROUP BY ALL
