WITH sums AS (
    SELECT ronda, comunas_c, opcion, coalesce(sum(votos), 0)::BIGINT AS votes
    FROM standing_votes WHERE is_candidate GROUP BY ALL
), shares AS (
    SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY ronda, comunas_c), 0) AS share FROM sums
)
SELECT sv.comunas_c, sv.opcion, pv.votes AS votes_pv, sv.votes AS votes_sv,
    pv.share AS share_pv, sv.share AS share_sv, sv.share - pv.share AS swing
FROM shares sv LEFT JOIN shares pv ON pv.ronda = 'pv' AND pv.comunas_c = sv.comunas_c AND pv.opcion = sv.opcion
WHERE sv.ronda = 'sv'
