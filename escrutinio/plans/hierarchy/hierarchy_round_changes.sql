WITH sides AS (
    SELECT ronda, level, code, string_agg(DISTINCT parent_code, ',' ORDER BY parent_code) AS parents,
        first(name ORDER BY parent_code) AS name
    FROM listed_nodes WHERE election = 'elecciones_presidente' AND parent_code IS NOT NULL GROUP BY ALL
)
SELECT level, code,
    CASE
        WHEN pv.ronda IS NULL THEN 'added'
        WHEN sv.ronda IS NULL THEN 'removed'
        WHEN pv.parents != sv.parents THEN 'moved'
        WHEN pv.name IS DISTINCT FROM sv.name THEN 'renamed'
    END AS change,
    pv.parents AS parents_pv, sv.parents AS parents_sv, pv.name AS name_pv, sv.name AS name_sv
FROM (SELECT * FROM sides WHERE ronda = 'pv') pv
FULL JOIN (SELECT * FROM sides WHERE ronda = 'sv') sv USING (level, code)
WHERE change IS NOT NULL
