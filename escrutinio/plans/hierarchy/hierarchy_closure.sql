WITH RECURSIVE ancestry AS (
    SELECT ronda, election, parent_level AS ancestor_level, parent_code AS ancestor_code, level, code, 1 AS distance
    FROM listed_nodes WHERE parent_code IS NOT NULL
    UNION ALL
    SELECT a.ronda, a.election, n.parent_level, n.parent_code, a.level, a.code, distance + 1
    FROM ancestry a JOIN listed_nodes n USING (ronda, election)
    WHERE n.level = ancestor_level AND n.code = ancestor_code AND n.parent_code IS NOT NULL
)
SELECT *, count(*) AS n_chains FROM ancestry GROUP BY ALL
