-- Every JSON download once, with its address, its parsed doc and, if it is not readable, the reason.
WITH pooled AS (
    SELECT DISTINCT 'menu_docs' AS source, * FROM menu_docs
    UNION ALL SELECT DISTINCT 'list_docs', * FROM list_docs
    UNION ALL SELECT DISTINCT 'result_docs', * FROM result_docs
    UNION ALL SELECT DISTINCT 'legacy_docs', * FROM legacy_docs
), unwrapped AS (
    SELECT *,
        regexp_extract(body, '(?is)<pre(\s[^>]*)?>(.*?)</pre\s*>', 2) AS content,
        if(body[1] = '<', content.replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&'), body) AS json_text
    FROM pooled
), parsed AS (
    -- DuckDB lets trailing commas, NaN and Infinity pass, which strict JSON does not.
    SELECT *,
        regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') AS is_lax,
        CASE WHEN json_valid(json_text) AND NOT is_lax THEN json_text END AS doc
    FROM unwrapped
), typed AS (
    SELECT *,
        CASE source
            WHEN 'result_docs' THEN json_type(doc, '$.title') = 'OBJECT'
            WHEN 'legacy_docs' THEN json_type(doc, '$.data') = 'ARRAY'
            ELSE json_type(doc) = 'ARRAY'
        END AS has_top,
        CASE source
            WHEN 'menu_docs' THEN json_type(doc, '$[*].data')
            WHEN 'result_docs' THEN [json_type(doc, '$.data'), json_type(doc, '$.resumen')]
            ELSE []
        END AS arrays,
        CASE source
            WHEN 'menu_docs' THEN json_type(doc, '$[*]') || json_type(doc, '$[*].data[*]')
            WHEN 'list_docs' THEN json_type(doc, '$[*]')
            WHEN 'result_docs' THEN json_type(doc, '$.data[*]') || json_type(doc, '$.resumen[*]')
            ELSE json_type(doc, '$.data[*]')
        END AS objects
    FROM parsed
)
SELECT source, fetch_id, ronda, fetched_at, body, doc,
    regexp_replace(url, '^[^/]*(/[^/]*){0,2}', '') AS address,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN has_top AND list_has_all(['ARRAY', 'NULL'], arrays) AND list_has_all(['OBJECT'], objects) THEN NULL
        ELSE 'shape'
    END AS reason,
    reason IS NULL AND row_number() OVER (
        PARTITION BY source, ronda, address, reason ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1 AS is_current
FROM typed
