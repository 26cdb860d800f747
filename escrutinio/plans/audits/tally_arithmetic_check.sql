WITH figures AS (
    SELECT f.ronda, f.code AS mesas_c,
        bool_and(votos IS NOT NULL) FILTER (is_candidate) AS all_counted,
        coalesce(sum(votos) FILTER (is_candidate), 0)::BIGINT AS candidate_sum,
        first(votos ORDER BY pos) FILTER (opcion = 'Válidamente Emitidos') AS valid,
        first(votos ORDER BY pos) FILTER (opcion = 'Votos Nulos') AS spoilt,
        first(votos ORDER BY pos) FILTER (opcion = 'Votos en Blanco') AS blank,
        first(votos ORDER BY pos) FILTER (opcion = 'Total Votación') AS total
    FROM result_fetches f LEFT JOIN current_lines USING (fetch_id) WHERE f.is_table AND f.is_current GROUP BY ALL
)
SELECT ronda, mesas_c,
    CASE
        WHEN all_counted IS NOT TRUE OR list_count([valid, spoilt, blank, total]) < 4 THEN 'incomplete'
        WHEN candidate_sum != valid THEN 'valid_differs'
        WHEN valid + spoilt + blank != total THEN 'total_differs'
    END AS problem,
    candidate_sum, valid, spoilt, blank, total
FROM figures WHERE problem IS NOT NULL
