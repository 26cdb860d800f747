WITH sums AS (
    SELECT ronda, locales_c, mesas_c, opcion, votos,
        sum(votos) OVER (PARTITION BY ronda, locales_c, mesas_c) AS own_all,
        sum(votos) OVER (PARTITION BY ronda, locales_c, opcion) - votos AS others,
        sum(votos) OVER (PARTITION BY ronda, locales_c) - own_all AS others_all,
        (votos + others) / nullif(own_all + others_all, 0) AS p
    FROM standing_votes WHERE is_candidate AND votos IS NOT NULL
    QUALIFY count(DISTINCT mesas_c) OVER (PARTITION BY ronda, locales_c) >= 3
)
SELECT ronda, locales_c, mesas_c, opcion, votos, votos / own_all AS share, others / others_all AS others_share,
    (share - others_share) / sqrt(p * (1 - p) * (1 / own_all + 1 / others_all)) AS z
FROM sums WHERE own_all >= 50 AND others_all >= 50 AND p > 0 AND p < 1 AND abs(z) > 5
