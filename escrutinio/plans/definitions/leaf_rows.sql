-- A row per path to the leaf level and line of the leaf's current document.
SELECT * FROM paths JOIN current_lines USING (ronda, election, level, code) WHERE is_leaf
