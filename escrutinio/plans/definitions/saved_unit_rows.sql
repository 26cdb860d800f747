-- A row per saved unit, way down to a leaf and line of the leaf's current document.
WITH places AS (
    SELECT u.*, n.code AS locales_c, n.name AS locales_d
    FROM saved_units u JOIN listed_nodes n USING (ronda, election)
    WHERE n.level = 'locales' AND n.parent_code = circ_electoral_c
), leaves AS (
    SELECT p.*, n.code AS mesas_c, n.name AS mesas_d, n.level, n.code
    FROM places p JOIN listed_nodes n USING (ronda, election)
    WHERE election != 'participacion' AND n.level = 'mesas' AND n.parent_code = locales_c
    UNION ALL
    SELECT *, NULL, NULL, 'locales', locales_c FROM places WHERE election = 'participacion'
)
SELECT * FROM leaves JOIN current_lines USING (ronda, election, level, code)
