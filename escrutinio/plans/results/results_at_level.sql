SELECT ronda, regiones_c, regiones_d, circ_senatorial_c, circ_senatorial_d, distritos_c, distritos_d,
    comunas_c, comunas_d, pos, is_summary, opcion, partido, votos, porcentaje
FROM paths JOIN current_lines USING (ronda, election, level, code)
WHERE election = 'elecciones_presidente' AND level = 'comunas'
