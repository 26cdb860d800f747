WITH located AS (
    SELECT top, ronda, election, comunas_c, circ_electoral_c, locales_c, mesas_c FROM walks WHERE level = 'mesas'
    QUALIFY row_number() OVER (
        PARTITION BY top, ronda, election, mesas_c ORDER BY comunas_c, circ_electoral_c, locales_c
    ) = 1
), older AS (
    SELECT t.* EXCLUDE (top), doc
    FROM located t JOIN json_downloads j
        ON j.ronda = t.ronda AND address = '/data/' || election || '/computomesas/' || mesas_c || '.json'
    WHERE top = 'comunas' AND source = 'legacy_docs' AND is_current
), entries AS (
    SELECT * EXCLUDE (doc), unnest(json_extract(doc, '$.data[*]')) AS entry,
        generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS i
    FROM older
), children AS (
    SELECT * EXCLUDE (entry), entry ->> 'a' AS pacto, unnest(json_extract(entry, '$.sd[*]')) AS child,
        generate_subscripts(json_extract(entry, '$.sd[*]'), 1) AS j
    FROM entries WHERE election = 'concejal'
), named AS (
    SELECT * FROM entries WHERE election != 'concejal'
    UNION ALL BY NAME
    SELECT * EXCLUDE (child), child AS entry FROM children WHERE (child ->> 'sd') IS NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (child), unnest(json_extract(child, '$.sd[*]')) AS entry,
        generate_subscripts(json_extract(child, '$.sd[*]'), 1) AS k
    FROM children
    UNION ALL BY NAME
    SELECT * EXCLUDE (doc), unnest([
        json_object('a', 'Votos Nulos', 'c', doc ->> '$.resumen[1].c'),
        json_object('a', 'Votos en Blanco', 'c', doc ->> '$.resumen[2].c')
    ]) AS entry
    FROM older
), stacked AS (
    SELECT 'legacy' AS source, * EXCLUDE (entry), entry ->> 'a' AS opcion,
        try_cast(regexp_extract(translate(entry ->> 'c', '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos
    FROM named
    UNION ALL BY NAME
    SELECT 'site' AS source, t.* EXCLUDE (top), opcion, votos, pos AS i
    FROM located t JOIN current_lines l ON l.ronda = t.ronda AND l.election = t.election AND code = mesas_c
    WHERE top = 'regiones' AND is_table
    UNION ALL BY NAME
    SELECT 'archive' AS source, ronda, 'elecciones_presidente' AS election, comunas_c, circ_electoral_c, locales_c,
        mesas_c, opcion, votos
    FROM standing_votes
)
SELECT source, ronda, election, comunas_c, circ_electoral_c, locales_c, mesas_c, pacto, opcion, votos
FROM stacked WHERE opcion NOT IN ('Válidamente Emitidos', 'Total Votación')
QUALIFY row_number() OVER (PARTITION BY source, ronda, election, mesas_c, pacto, opcion ORDER BY i NULLS LAST, j, k) = 1
