WITH kept AS (
    SELECT 'elecciones_presidente' AS election, row_id, ronda, locales_c, mesas_d AS mesa, opcion,
        votos AS figure, regiones_c
    FROM vote_rows WHERE coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación')
    UNION ALL
    SELECT 'participacion', row_id, ronda, locales_c, mesa, NULL, total_electores, regiones_c
    FROM turnout_rows WHERE mesa IS DISTINCT FROM 'TOTAL'
)
SELECT * EXCLUDE (figure, regiones_c),
    try_cast(regexp_extract(translate(figure, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS amount,
    coalesce(regexp_extract(mesa, '[VM]$'), '') AS tipo_mesa,
    ((try_cast(regexp_extract(regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS reg_cod
FROM kept
