WITH needed AS (
    SELECT DISTINCT ronda,
        '/data/' || election || CASE
            WHEN NOT is_leaf THEN '/filters/' || below.level || '/' || parent_word
            WHEN paths.level = 'mesas' THEN '/computomesas'
            ELSE '/computo/' || paths.level
        END || '/' || code || '.json' AS address,
        election, paths.level, code, if(is_leaf, 'result', 'list') AS wanted
    FROM paths LEFT JOIN level_links below ON below.parent_level = paths.level
    WHERE is_leaf OR paths.level != 'mesas'
)
SELECT n.*, count(fetch_id) AS attempts
FROM needed n LEFT JOIN json_downloads j ON j.ronda = n.ronda AND j.address = n.address AND source = wanted || '_docs'
GROUP BY ALL HAVING count(reason) = count(fetch_id)
