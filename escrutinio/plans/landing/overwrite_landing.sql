WITH landed AS (
    SELECT ronda, election, circ_electoral_c, if(election = 'participacion', voters, votos) AS amount, false AS is_new
    FROM csv_records WHERE circ_electoral_c IS NOT NULL
    UNION ALL
    SELECT ronda, election, circ_electoral_c, if(election = 'participacion', voters, votos), true FROM leaf_rows
), judged AS (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY ronda, election, circ_electoral_c) AS stays FROM landed
)
SELECT ronda, election, circ_electoral_c,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END AS action,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(amount) FILTER (stays), 0)::BIGINT AS total_after
FROM judged GROUP BY ALL
