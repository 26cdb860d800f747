WITH presidential AS (
    SELECT * EXCLUDE (ronda, mesas_c, board) FROM legacy_tables WHERE tipo_eleccion = 'elecciones_presidente'
), entries AS (
    SELECT * EXCLUDE (doc), unnest(json_extract(doc, '$.data[*]')) AS entry FROM presidential
), exported AS (
    SELECT * EXCLUDE (entry), entry ->> 'a' AS candidato, entry ->> 'b' AS blanco, entry ->> 'c' AS votos,
        (entry ->> 'f') IS DISTINCT FROM '' AS electo
    FROM entries
    UNION ALL SELECT * EXCLUDE (doc), 'Votos Nulos', NULL, doc ->> '$.resumen[1].c', NULL FROM presidential
    UNION ALL SELECT * EXCLUDE (doc), 'Votos en Blancos', NULL, doc ->> '$.resumen[2].c', NULL FROM presidential
)
SELECT * REPLACE (try_cast(regexp_extract(translate(votos, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos)
FROM exported
