WITH unit AS (
    SELECT * FROM saved_units WHERE ronda = 'pv' AND election = 'participacion'
    ORDER BY regiones_c, circ_senatorial_c, distritos_c, comunas_c, circ_electoral_c,
        regiones_d, circ_senatorial_d, distritos_d, comunas_d, circ_electoral_d
    LIMIT 1
)
SELECT file_name, u.* EXCLUDE (ronda, election, file_name), n.code AS locales_c, n.name AS locales_d,
    pos, mesa, total_electores, total_votantes, participacion
FROM unit u JOIN listed_nodes n USING (ronda, election) JOIN current_lines USING (ronda, election, level, code)
WHERE n.level = 'locales' AND n.parent_code = circ_electoral_c
