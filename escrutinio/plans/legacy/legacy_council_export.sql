WITH summaries AS (
    SELECT * EXCLUDE (ronda, mesas_c, board, doc), unnest(['Votos Nulos', 'Votos en Blancos']) AS nombre,
        unnest([doc ->> '$.resumen[1].c', doc ->> '$.resumen[2].c']) AS votos
    FROM legacy_tables WHERE tipo_eleccion = 'concejal'
)
SELECT * EXCLUDE (ronda, mesas_c, mark), mark IS DISTINCT FROM '' AS electo FROM council_runners
UNION ALL BY NAME
SELECT * REPLACE (try_cast(regexp_extract(translate(votos, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos)
FROM summaries
