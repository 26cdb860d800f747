WITH expected AS (
    SELECT DISTINCT ronda, election, regiones_c, file_name FROM paths WHERE level = 'circ_electoral'
)
SELECT ronda, election, regiones_c, count(*) AS n_expected, count(*) FILTER (len(records) > 0) AS n_landed,
    count(*) FILTER (len(records) = 0) AS n_unusable, count(*) FILTER (status IS NULL) AS n_missing,
    n_landed / n_expected AS landed_share
FROM expected LEFT JOIN csv_files USING (ronda, election, file_name) GROUP BY ronda, election, regiones_c
