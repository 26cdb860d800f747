SELECT DISTINCT *, 'cache' AS source FROM level_cache
UNION ALL BY NAME
SELECT *, 'walk' AS source FROM walked_units ANTI JOIN level_cache USING (ronda, election)
