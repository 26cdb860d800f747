WITH endings AS (
    SELECT ronda, regiones_c, opcion, count(*) AS n_tables, histogram(votos % 10) AS seen
    FROM standing_votes WHERE is_candidate AND votos >= 10 GROUP BY ALL
), counted AS (
    SELECT * EXCLUDE (seen), [coalesce(seen[digit], 0)::BIGINT FOR digit IN range(10)] AS digits FROM endings
)
SELECT *, list_sum([(n - n_tables / 10) ^ 2 / (n_tables / 10) FOR n IN digits]) AS chi_square,
    n_tables >= 50 AND chi_square > 21.666 AS uneven
FROM counted
