WITH sums AS (
    SELECT ronda, comunas_c, opcion, coalesce(sum(votos), 0)::BIGINT AS votos
    FROM standing_votes WHERE is_candidate GROUP BY ALL
), ranked AS (
    SELECT ronda, comunas_c, list(opcion ORDER BY votos DESC, opcion) AS names,
        list(votos ORDER BY votos DESC) AS votes
    FROM sums GROUP BY ALL
)
SELECT ronda, comunas_c, names[1] AS winner, votes[1] AS winner_votes, names[2] AS runner_up,
    votes[2] AS runner_up_votes, list_sum(votes)::BIGINT AS valid_votes,
    (votes[1] - votes[2]) / nullif(valid_votes, 0) AS margin
FROM ranked
