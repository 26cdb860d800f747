SELECT v.row_id, t.row_id AS turnout_row_id, ronda, v.comunas_c, circ_electoral_c, locales_c, mesas_c, mesas_d, opcion,
    try_cast(regexp_extract(translate(votos, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos,
    try_cast(regexp_extract(translate(total_electores, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS total_electores
FROM vote_rows v JOIN turnout_rows t USING (ronda, circ_electoral_c, locales_c)
WHERE mesas_d = mesa AND mesa != 'TOTAL' AND coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación')
