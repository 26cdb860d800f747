-- The nodes of all root and child lists.
WITH lists AS (
    SELECT *, string_split(address, '/') AS part FROM json_downloads
    WHERE source = 'list_docs' AND reason IS NULL
        AND regexp_full_match(address, '/data/[^/]+/filters/((regiones|comunas)/all|[^/]+/[^/]+/[^/]+)\.json')
), entries AS (
    SELECT ronda, address, fetched_at, fetch_id, parent_level,
        part[3] AS election, part[5] AS level, part[7][:-6] AS parent_code,
        unnest(json_extract(doc, '$[*]')) AS entry, generate_subscripts(json_extract(doc, '$[*]'), 1) AS pos
    FROM lists LEFT JOIN level_links ON part[5] = level_links.level AND part[6] = parent_word
    WHERE len(part) = 6 OR parent_level IS NOT NULL
)
SELECT ronda, address, entry ->> 'c' AS code, election, level, parent_level, parent_code,
    first(entry ->> 'd' ORDER BY fetched_at DESC, fetch_id DESC, pos) AS name, min(fetched_at) AS first_seen
FROM entries WHERE code IS NOT NULL GROUP BY ALL
