-- The readable result downloads, with the node that their address names.
WITH located AS (
    SELECT *, string_split(address, '/') AS part,
        CASE
            WHEN regexp_full_match(address, '/data/[^/]+/computomesas/[^/]+\.json') THEN 'mesas'
            WHEN regexp_full_match(address, '/data/[^/]+/computo/[^/]+/[^/]+\.json') THEN nullif(part[5], 'mesas')
        END AS level
    FROM json_downloads WHERE source = 'result_docs' AND reason IS NULL
)
SELECT fetch_id, ronda, address, fetched_at, is_current, part[3] AS election, level, part[-1][:-6] AS code,
    election = 'elecciones_presidente' AND level = 'mesas' AS is_table,
    json_extract_string(doc, '$.title.*') AS labels,
    json_extract(doc, '$.data[*]') || json_extract(doc, '$.resumen[*]') AS entries,
    len(json_extract(doc, '$.data[*]')) AS n_data
FROM located
