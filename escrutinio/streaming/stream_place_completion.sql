WITH reports AS (
    SELECT ronda, code, min(fetched_at) AS reported_at
    FROM result_lines WHERE is_table AND is_candidate AND votos > 0 GROUP BY ALL
)
SELECT ronda, parent_code AS locales_c, count(*) AS n_tables, count(reported_at) AS n_reported,
    min(reported_at) AS first_at, if(n_reported = n_tables, max(reported_at), NULL) AS completed_at
FROM listed_nodes LEFT JOIN reports USING (ronda, code)
WHERE election = 'elecciones_presidente' AND level = 'mesas' GROUP BY ronda, parent_code
