SELECT ronda, COLUMNS('^[^m].*_[cd]$'), pos, mesa, electors AS total_electores, voters AS total_votantes, participacion,
    coalesce(regexp_extract(mesa, '[VM]$'), '') AS tipo_mesa,
    ((try_cast(regexp_extract(regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS reg_cod
FROM leaf_rows WHERE election = 'participacion' AND mesa IS DISTINCT FROM 'TOTAL'
