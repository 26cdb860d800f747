WITH headers AS (
    SELECT ronda, election, circ_electoral_c, array_to_string([coalesce(label, '') FOR label IN labels], '|') AS header,
        count(DISTINCT fetch_id) AS n
    FROM paths JOIN result_fetches USING (ronda, election, level, code) WHERE is_leaf AND is_current GROUP BY ALL
)
SELECT ronda, election, circ_electoral_c, sum(n)::BIGINT AS n_documents, count(*) AS n_headers,
    first(header ORDER BY n DESC, header) AS header, max(n) AS n_agreeing
FROM headers GROUP BY ALL
