WITH counted AS (
    SELECT ronda, circ_electoral_c, locales_c, mesas_c, mesas_d,
        coalesce(sum(votos) FILTER (is_candidate OR opcion IN ('Votos Nulos', 'Votos en Blanco')), 0) AS ballots
    FROM standing_votes GROUP BY ALL
)
SELECT ronda, circ_electoral_c, locales_c, mesas_c, mesas_d,
    CASE WHEN ballots > electors THEN 'over_roll' WHEN ballots != voters THEN 'voters_differ' END AS problem,
    ballots::BIGINT AS cast_votes, electors, voters
FROM counted JOIN standing_turnout USING (ronda, circ_electoral_c, locales_c)
WHERE mesa = mesas_d AND problem IS NOT NULL
