WITH menu_groups AS (
    SELECT ronda, unnest(json_extract(doc, '$[*]')) AS menu_group
    FROM json_downloads WHERE source = 'menu_docs' AND is_current
), on_offer AS (
    SELECT DISTINCT ronda, unnest(json_extract_string(menu_group, '$.data[*].id')) AS election, true AS offered
    FROM menu_groups WHERE (menu_group -> 'activo')::VARCHAR = 'true'
), requests AS (
    SELECT ronda, source, address, string_split(address, '/')[3] AS election, bool_or(reason IS NULL) AS is_readable,
        regexp_full_match(address, '(?s)/data/[^/]+/filters/[^/]+/.*\.json') AS is_list,
        regexp_full_match(address, '/data/[^/]+/computo(mesas|/[^/]+)/[^/]+\.json') AS is_result,
        source = 'list_docs'
            AND regexp_full_match(address, '/data/[^/]+/filters/(regiones|comunas)/all\.json') AS is_root
    FROM json_downloads WHERE source != 'menu_docs' GROUP BY ronda, source, address
), crawled AS (
    SELECT ronda, election, count(*) FILTER (is_list) AS n_lists, count(*) FILTER (is_result) AS n_results,
        bool_or(is_root AND is_readable) AS has_root
    FROM requests WHERE is_list OR is_result GROUP BY ALL
)
SELECT ronda, election, offered IS TRUE AS offered,
    coalesce(n_lists, 0) AS n_lists, coalesce(n_results, 0) AS n_results,
    if(has_root, NULL, '/data/' || election || '/filters/' || if(ronda = 'old', 'comunas', 'regiones') || '/all.json')
        AS start_address
FROM on_offer FULL JOIN crawled USING (ronda, election) WHERE election != ''
