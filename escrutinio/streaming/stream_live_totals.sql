WITH members AS (
    SELECT DISTINCT ronda, election, level, code, regiones_c FROM paths
)
SELECT ronda, regiones_c, opcion, coalesce(sum(votos), 0)::BIGINT AS votos, count(DISTINCT code) AS n_tables
FROM members JOIN current_lines USING (ronda, election, level, code) WHERE is_table AND opcion IS NOT NULL GROUP BY ALL
