WITH pacts AS (
    SELECT ronda, cod_com, pacto, sum(votos)::BIGINT AS votos, count(*) AS n_runners,
        count(*) FILTER (marked) AS n_marked
    FROM council_totals GROUP BY ALL
)
SELECT *, votos / nullif(sum(votos) OVER (PARTITION BY ronda, cod_com), 0) AS share FROM pacts
