-- The older site's paths to tables, with their current documents and counting boards.
SELECT w.ronda, mesas_c, doc, doc -> 'colegioEscrutador' AS board,
    election AS tipo_eleccion, comunas_c AS cod_com, comunas_d AS nom_com, circ_electoral_c AS cod_circ,
    circ_electoral_d AS nom_circ, locales_c AS cod_local, locales_d AS nom_local,
    board ->> 'cm' AS cod_mesa, board ->> 'nm' AS nom_mesa, board ->> 'c' AS c,
    board ->> 'cc' AS cod_colegio_escrutador, board ->> 'd' AS d, board ->> 'dv' AS dv,
    board ->> 'nev' AS nev, board ->> 'nr' AS nr, board ->> 'r' AS r
FROM walks w JOIN json_downloads j
    ON j.ronda = w.ronda AND address = '/data/' || election || '/computomesas/' || mesas_c || '.json'
WHERE top = 'comunas' AND source = 'legacy_docs' AND is_current
