WITH judged AS (
    SELECT *, votos > (
        SELECT coalesce(max(rival.votos), 0) FROM standing_votes rival
        WHERE rival.ronda = own.ronda AND rival.mesas_c = own.mesas_c AND rival.opcion != own.opcion
            AND rival.is_candidate
    ) AS wins
    FROM standing_votes own WHERE is_candidate
), sums AS (
    SELECT ronda, opcion, coalesce(sum(votos), 0)::BIGINT AS votos, count(*) FILTER (wins) AS tables_won
    FROM judged GROUP BY ALL
)
SELECT ronda, opcion, votos, votos / nullif(sum(votos) OVER (PARTITION BY ronda), 0) AS share,
    (rank() OVER (PARTITION BY ronda ORDER BY votos DESC))::INT AS place,
    2 * votos > sum(votos) OVER (PARTITION BY ronda) AS majority, tables_won
FROM sums
