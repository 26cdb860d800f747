WITH cut_offs AS (
    SELECT DISTINCT ronda, to_timestamp((floor(epoch(fetched_at) / 900) + 1) * 900) AS as_of
    FROM result_fetches WHERE is_table
), standing AS (
    SELECT ronda, as_of, code, first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_id
    FROM cut_offs JOIN result_fetches USING (ronda) WHERE is_table AND fetched_at < as_of GROUP BY ALL
), candidates AS (
    SELECT DISTINCT ronda, opcion FROM result_lines WHERE is_table AND is_candidate
), totals AS (
    SELECT ronda, as_of, opcion, coalesce(sum(votos), 0)::BIGINT AS votos, count(DISTINCT standing.code) AS n_tables
    FROM standing JOIN candidates USING (ronda) LEFT JOIN result_lines USING (ronda, fetch_id, opcion) GROUP BY ALL
)
SELECT *, votos / nullif(sum(votos) OVER (PARTITION BY ronda, as_of), 0) AS share FROM totals
