-- The records of all unit files, with their path columns and fields.
WITH record AS (
    SELECT ronda, election, file_name, labels, unnest(records) AS cells,
        (generate_subscripts(records, 1) - 1)::INT AS pos
    FROM csv_files
)
SELECT ronda, election, file_name, pos,
    cells[list_position(labels, 'regiones_c')] AS regiones_c,
    cells[list_position(labels, 'regiones_d')] AS regiones_d,
    cells[list_position(labels, 'circ_senatorial_c')] AS circ_senatorial_c,
    cells[list_position(labels, 'circ_senatorial_d')] AS circ_senatorial_d,
    cells[list_position(labels, 'distritos_c')] AS distritos_c,
    cells[list_position(labels, 'distritos_d')] AS distritos_d,
    cells[list_position(labels, 'comunas_c')] AS comunas_c,
    cells[list_position(labels, 'comunas_d')] AS comunas_d,
    cells[list_position(labels, 'circ_electoral_c')] AS circ_electoral_c,
    cells[list_position(labels, 'circ_electoral_d')] AS circ_electoral_d,
    cells[list_position(labels, 'locales_c')] AS locales_c,
    cells[list_position(labels, 'locales_d')] AS locales_d,
    cells[list_position(labels, 'mesas_c')] AS mesas_c,
    cells[list_position(labels, 'mesas_d')] AS mesas_d,
    cells[list_position(labels, 'Nombre de los Candidatos')] AS opcion,
    cells[list_position(labels, 'Partido')] AS partido,
    cells[list_position(labels, 'Votos')] AS votos_text,
    cells[list_position(labels, 'Porcentaje')] AS porcentaje,
    cells[list_position(labels, 'Electo')] AS electo,
    cells[list_position(labels, 'Mesa')] AS mesa,
    cells[list_position(labels, 'Total Electores')] AS total_electores,
    cells[list_position(labels, 'Total Votantes')] AS total_votantes,
    try_cast(regexp_extract(translate(votos_text, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos,
    try_cast(regexp_extract(translate(total_electores, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS electors,
    try_cast(regexp_extract(translate(total_votantes, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS voters,
    CASE election
        WHEN 'elecciones_presidente' THEN coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación')
        WHEN 'participacion' THEN mesa IS DISTINCT FROM 'TOTAL'
    END AS is_clean
FROM record
