WITH tallies AS (
    SELECT ronda, comunas_c, mesas_c, list([opcion, coalesce(votos, -1)::VARCHAR] ORDER BY opcion) AS tally,
        sum(votos) FILTER (is_candidate) AS valid_votes
    FROM standing_votes GROUP BY ALL HAVING valid_votes >= 50
)
SELECT ronda, comunas_c, mesas_c, min(mesas_c) OVER same AS first_mesa, count(*) OVER same AS group_size,
    valid_votes::BIGINT AS valid_votes
FROM tallies WINDOW same AS (PARTITION BY ronda, comunas_c, tally) QUALIFY group_size > 1
