WITH fresh AS (
    SELECT ronda, election, file_name, count(*) AS n FROM saved_unit_rows GROUP BY ALL
)
SELECT DISTINCT ronda, election, file_name,
    CASE WHEN status IS NOT NULL THEN 'kept' WHEN n > 0 THEN 'landed' ELSE 'nothing' END AS action,
    coalesce(len(records), n, 0) AS n_rows
FROM saved_units
LEFT JOIN csv_files USING (ronda, election, file_name)
LEFT JOIN fresh USING (ronda, election, file_name)
