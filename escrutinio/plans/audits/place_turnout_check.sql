WITH figures AS (
    SELECT fetch_id,
        first(electors ORDER BY pos) FILTER (mesa = 'TOTAL') AS total_electores,
        first(voters ORDER BY pos) FILTER (mesa = 'TOTAL') AS total_votantes,
        first(participacion ORDER BY pos) FILTER (mesa = 'TOTAL') AS participacion,
        count(*) FILTER (mesa IS DISTINCT FROM 'TOTAL') AS lines,
        sum(electors) FILTER (mesa IS DISTINCT FROM 'TOTAL') AS all_electors,
        sum(voters) FILTER (mesa IS DISTINCT FROM 'TOTAL') AS all_voters
    FROM current_lines GROUP BY fetch_id
)
SELECT ronda, COLUMNS('^(regiones|circ_senatorial|distritos|comunas|circ_electoral|locales)_[cd]$'),
    total_electores, total_votantes, participacion, coalesce(lines, 0) AS n_lines,
    coalesce(all_electors, 0)::BIGINT AS summed_electores, coalesce(all_voters, 0)::BIGINT AS summed_votantes,
    CASE WHEN total_electores + total_votantes IS NOT NULL
        THEN total_electores = summed_electores AND total_votantes = summed_votantes
    END AS agrees
FROM paths JOIN result_fetches USING (ronda, election, level, code) LEFT JOIN figures USING (fetch_id)
WHERE election = 'participacion' AND level = 'locales' AND is_current
