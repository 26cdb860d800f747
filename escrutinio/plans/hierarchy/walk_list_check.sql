WITH split AS (
    SELECT ronda, address, doc, string_split(address, '/') AS part, part[3] AS election, part[5] AS level,
        part[7][:-6] AS parent_code,
        list_position(
            ['regiones', 'circ_senatorial', 'distritos', 'comunas', 'circ_electoral', 'locales', 'mesas'], level
        ) AS depth,
        list_position(
            ['byregion', 'bycirc_senatorial', 'bydistrito', 'bycomuna', 'bycirc_electoral', 'bylocales'], part[6]
        ) AS above,
        CASE
            WHEN len(part) = 6 THEN 'whole' WHEN depth = above + 1 THEN 'child' WHEN depth > above THEN 'skip'
        END AS form
    FROM json_downloads
    WHERE source = 'list_docs' AND reason IS NULL
        AND regexp_full_match(address, '/data/[^/]+/filters/[^/]+/([^/]+/)?[^/]+\.json')
), lists AS (
    SELECT ronda, address, election, level, form, above, parent_code,
        list_distinct(flatten(list(json_extract_string(doc, '$[*].c')))) AS nodes
    FROM split WHERE depth IS NOT NULL AND form IS NOT NULL GROUP BY ALL
), ancestry AS (
    SELECT ronda, election, level, code, unnest([NULL, 1, 2, 3, 4, 5, 6]) AS above,
        unnest([NULL, regiones_c, circ_senatorial_c, distritos_c, comunas_c, circ_electoral_c, locales_c])
            AS parent_code
    FROM walks
), reached AS (
    SELECT ronda, election, level, above, parent_code, list(DISTINCT code) AS codes FROM ancestry GROUP BY ALL
), compared AS (
    SELECT l.*, coalesce(codes, []) AS walked, len(list_intersect(nodes, walked)) AS n_both
    FROM lists l LEFT JOIN reached r ON r.ronda = l.ronda AND r.election = l.election AND r.level = l.level
        AND r.above IS NOT DISTINCT FROM l.above AND r.parent_code IS NOT DISTINCT FROM l.parent_code
)
SELECT ronda, address, election, level, form, len(nodes) AS n_nodes, len(nodes) - n_both AS n_not_walked,
    len(walked) - n_both AS n_not_listed
FROM compared
