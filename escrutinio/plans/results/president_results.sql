SELECT ronda, COLUMNS('_[cd]$'), pos, opcion, partido, votos, porcentaje, electo,
    coalesce(regexp_extract(mesas_d, '[VM]$'), '') AS tipo_mesa,
    ((try_cast(regexp_extract(regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS reg_cod
FROM leaf_rows
WHERE election = 'elecciones_presidente' AND coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación')
