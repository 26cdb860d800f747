WITH pacts AS (
    SELECT ronda, string_split(address, '/')[5][:-6] AS mesas_c, unnest(json_extract(doc, '$.data[*]')) AS pact,
        (generate_subscripts(json_extract(doc, '$.data[*]'), 1) - 1)::INT AS pos
    FROM json_downloads WHERE source = 'legacy_docs' AND is_current
        AND regexp_full_match(address, '/data/concejal/computomesas/[^/]+\.json')
), children AS (
    SELECT ronda, mesas_c, pos, unnest(json_extract(pact, '$.sd[*]')) AS child FROM pacts
), runners AS (
    SELECT ronda, mesas_c, pos, unnest(json_extract(child, '$.sd[*]')) AS runner FROM children
    UNION ALL SELECT * FROM children WHERE (child ->> 'sd') IS NULL
), sums AS (
    SELECT ronda, mesas_c, pos, count(*) AS n_runners,
        sum(try_cast(regexp_extract(translate(runner ->> 'c', '. ', ''), '^[0-9]{1,12}$') AS BIGINT)) AS votos
    FROM runners GROUP BY ALL
)
SELECT ronda, mesas_c, pos, pact ->> 'a' AS pacto,
    try_cast(regexp_extract(translate(pact ->> 'c', '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS printed,
    coalesce(n_runners, 0)::INT AS n_runners, coalesce(votos, 0)::BIGINT AS summed, printed = summed AS agrees
FROM pacts LEFT JOIN sums USING (ronda, mesas_c, pos)
