WITH sums AS (
    SELECT ronda, regiones_c, locales_c, opcion, coalesce(sum(votos), 0)::BIGINT AS votos
    FROM standing_votes WHERE is_candidate GROUP BY ALL
), places AS (
    SELECT *, (sum(votos) OVER (PARTITION BY ronda, regiones_c, locales_c))::BIGINT AS valid_votes,
        votos / valid_votes AS share
    FROM sums QUALIFY valid_votes >= 100
)
SELECT ronda, regiones_c, opcion,
    row_number() OVER (PARTITION BY ronda, regiones_c, opcion ORDER BY share DESC, votos DESC, locales_c)::INT AS place,
    locales_c, votos, valid_votes, share
FROM places QUALIFY place <= 10
