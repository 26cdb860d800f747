-- The distinct saved units as paths.
SELECT DISTINCT ronda, election, cod_reg AS regiones_c, reg AS regiones_d, cod_cs AS circ_senatorial_c,
    cs AS circ_senatorial_d, cod_dis AS distritos_c, dis AS distritos_d, cod_com AS comunas_c, com AS comunas_d,
    cod_circ AS circ_electoral_c, circ AS circ_electoral_d,
    concat(cod_reg, '-', reg, '-', cod_com, '-', com, '-', cod_circ, '-', circ, '.csv') AS file_name
FROM level_cache
