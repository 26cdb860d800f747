WITH published AS (
    SELECT ronda, code AS mesas_c, opcion, first(votos ORDER BY pos) AS corrected
    FROM current_lines WHERE is_table AND is_candidate GROUP BY ALL
), compared AS (
    SELECT *, corrected IS DISTINCT FROM votos AS changed
    FROM csv_records JOIN published USING (ronda, mesas_c, opcion) WHERE election = 'elecciones_presidente'
)
SELECT ronda, file_name, count(*) AS n_compared, count(*) FILTER (changed) AS n_changed,
    count(DISTINCT mesas_c) FILTER (changed) AS n_tables_changed,
    (sum(coalesce(corrected, 0) - coalesce(votos, 0)) FILTER (changed))::BIGINT AS net_change
FROM compared GROUP BY ALL HAVING n_changed > 0
