SELECT ronda, election, level, code, count(DISTINCT parent_code) AS n_parents,
    string_agg(DISTINCT parent_code, ',' ORDER BY parent_code) AS parents, count(DISTINCT name) AS n_names
FROM listed_nodes WHERE parent_code IS NOT NULL GROUP BY ALL HAVING n_parents > 1
