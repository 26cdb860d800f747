SELECT ronda, mesas_c, opcion,
    ((try_cast(regexp_extract(regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS nro_region,
    regiones_d AS region, comunas_d AS comuna, circ_electoral_d AS circ_electoral, locales_d AS local_nombre,
    string_split(mesas_d, '-')[1] AS mesa, mesas_d AS mesas_fusionadas, votos
FROM standing_votes WHERE opcion NOT IN ('Válidamente Emitidos', 'Total Votación')
