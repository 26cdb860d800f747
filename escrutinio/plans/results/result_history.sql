WITH readings AS (
    SELECT ronda, code AS mesas_c, opcion, fetched_at, fetch_id, first(votos ORDER BY pos) AS votos
    FROM result_lines WHERE is_table AND opcion IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM readings
    WINDOW series AS (PARTITION BY ronda, mesas_c, opcion ORDER BY fetched_at, fetch_id)
    QUALIFY row_number() OVER series = 1 OR votos IS DISTINCT FROM lag(votos) OVER series
)
SELECT ronda, mesas_c, opcion, (row_number() OVER series)::INT AS version, votos,
    fetched_at AS valid_from, lead(fetched_at) OVER series AS valid_to
FROM changes WINDOW series AS (PARTITION BY ronda, mesas_c, opcion ORDER BY fetched_at, fetch_id)
