WITH cell AS (
    SELECT *, unnest(labels) AS title, generate_subscripts(labels, 1) AS n FROM current_lines
)
SELECT fetch_id, ronda, address, pos, is_summary, (n - 1)::INT AS col_no,
    concat(title, '_' || nullif(row_number() OVER (PARTITION BY fetch_id, pos, title ORDER BY n), 1)) AS label,
    cells[n] AS value
FROM cell WHERE title != '' AND NOT starts_with(title, 'Unnamed')
