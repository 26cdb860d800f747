-- The lines of all readable result downloads, with their fields.
WITH entry AS (
    SELECT * EXCLUDE (entries), json_extract_string(unnest(entries), '$.*') AS cells,
        (generate_subscripts(entries, 1) - 1)::INT AS pos
    FROM result_fetches
)
SELECT *, pos >= n_data AS is_summary,
    cells[list_position(labels, 'Nombre de los Candidatos')] AS opcion,
    cells[list_position(labels, 'Partido')] AS partido,
    cells[list_position(labels, 'Votos')] AS votos_text,
    cells[list_position(labels, 'Porcentaje')] AS porcentaje,
    cells[list_position(labels, 'Electo')] AS electo,
    cells[list_position(labels, 'Mesa')] AS mesa,
    cells[list_position(labels, 'Total Electores')] AS total_electores,
    cells[list_position(labels, 'Total Votantes')] AS total_votantes,
    cells[list_position(labels, 'Participación')] AS participacion,
    try_cast(regexp_extract(translate(votos_text, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos,
    try_cast(regexp_extract(translate(total_electores, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS electors,
    try_cast(regexp_extract(translate(total_votantes, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS voters,
    opcion NOT IN ('Válidamente Emitidos', 'Votos Nulos', 'Votos en Blanco', 'Total Votación') AS is_candidate
FROM entry WHERE len(cells) <= len(labels)
