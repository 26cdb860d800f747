SELECT ronda, election, file_name, pos, COLUMNS('_[cd]$'), opcion, partido, votos, mesa, electors AS total_electores,
    coalesce(regexp_extract(if(election = 'participacion', mesa, mesas_d), '[VM]$'), '') AS tipo_mesa,
    ((try_cast(regexp_extract(regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS reg_cod
FROM csv_records WHERE is_clean
