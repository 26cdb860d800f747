-- A row per council path and runner.
WITH pacts AS (
    SELECT * EXCLUDE (doc, board), unnest(json_extract(doc, '$.data[*]')) AS pact
    FROM legacy_tables WHERE tipo_eleccion = 'concejal'
), children AS (
    SELECT * EXCLUDE (pact), pact ->> 'a' AS pacto, unnest(json_extract(pact, '$.sd[*]')) AS child FROM pacts
), runners AS (
    SELECT * EXCLUDE (child), child ->> 'a' AS subpacto, unnest(json_extract(child, '$.sd[*]')) AS runner FROM children
    UNION ALL
    SELECT * EXCLUDE (child), NULL, child FROM children WHERE (child ->> 'sd') IS NULL
)
SELECT * EXCLUDE (runner), runner ->> 'b' AS partido, runner ->> 'a' AS nombre,
    try_cast(regexp_extract(translate(runner ->> 'c', '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS votos,
    runner ->> 'f' AS mark
FROM runners
