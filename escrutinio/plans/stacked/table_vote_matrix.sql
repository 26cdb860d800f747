WITH papers AS (
    SELECT ronda, coalesce(list(DISTINCT opcion ORDER BY opcion) FILTER (is_candidate), []) AS candidates
    FROM standing_votes GROUP BY ALL
), tallies AS (
    SELECT ronda, mesas_c, map_from_entries(list((opcion, votos))) AS tally FROM standing_votes GROUP BY ALL
)
SELECT ronda, mesas_c, [tally[candidate] FOR candidate IN candidates] AS votos,
    tally['Votos Nulos'] AS spoilt, tally['Votos en Blanco'] AS blank
FROM tallies JOIN papers USING (ronda)
