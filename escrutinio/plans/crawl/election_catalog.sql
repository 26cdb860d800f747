WITH menu_groups AS (
    SELECT fetch_id, ronda, unnest(json_extract(doc, '$[*]')) AS menu_group,
        generate_subscripts(json_extract(doc, '$[*]'), 1) - 1 AS group_pos
    FROM json_downloads WHERE source = 'menu_docs' AND is_current
), entries AS (
    SELECT *, unnest(json_extract(menu_group, '$.data[*]')) AS entry,
        generate_subscripts(json_extract(menu_group, '$.data[*]'), 1) - 1 AS entry_pos
    FROM menu_groups WHERE (menu_group -> 'activo')::VARCHAR = 'true'
)
SELECT fetch_id, ronda, group_pos::INT AS group_pos, entry_pos::INT AS entry_pos,
    entry ->> 'id' AS id, entry ->> 'nombre' AS nombre, entry ->> 'ruta' AS ruta, entry ->> 'tipo' AS tipo
FROM entries
