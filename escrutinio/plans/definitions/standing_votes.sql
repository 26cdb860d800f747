-- The newest stacked row of each table and opcion.
SELECT * REPLACE (try_cast(regexp_extract(translate(votos, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos),
    opcion NOT IN ('Válidamente Emitidos', 'Votos Nulos', 'Votos en Blanco', 'Total Votación') AS is_candidate
FROM vote_rows WHERE opcion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ronda, mesas_c, opcion ORDER BY landed_at DESC, row_id DESC) = 1
