-- The paths down to the unit, with the columns of a saved list.
SELECT ronda, election, regiones_c AS cod_reg, regiones_d AS reg, circ_senatorial_c AS cod_cs, circ_senatorial_d AS cs,
    distritos_c AS cod_dis, distritos_d AS dis, comunas_c AS cod_com, comunas_d AS com,
    circ_electoral_c AS cod_circ, circ_electoral_d AS circ
FROM paths WHERE level = 'circ_electoral'
