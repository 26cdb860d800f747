WITH classed AS (
    SELECT *, string_split(address, '/') AS part,
        CASE
            WHEN regexp_full_match(address, '(?s)/data/[^/]+/filters/[^/]+/.*\.json') THEN [part[3], 'filtro', part[5]]
            WHEN regexp_full_match(address, '/data/[^/]+/computo/[^/]+/[^/]+\.json') THEN [part[3], 'computo', part[5]]
            WHEN regexp_full_match(address, '/data/[^/]+/computomesas/[^/]+\.json') THEN [part[3], 'computo', 'mesas']
            ELSE ['', '', '']
        END AS class
    FROM json_downloads WHERE source != 'menu_docs'
)
SELECT source, ronda, class[1] AS election, class[2] AS action, class[3] AS level, count(*) AS n_fetches,
    count(DISTINCT address) AS n_addresses, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM classed GROUP BY ALL
