WITH landed AS (
    SELECT * FROM csv_records
    UNION ALL BY NAME
    SELECT * FROM saved_unit_rows ANTI JOIN unit_files USING (ronda, election, file_name)
), results AS (
    SELECT nullif(COLUMNS('_[cd]$|^(opcion|partido)$'), ''), votos, nullif(COLUMNS('^(porcentaje|electo)$'), '')
    FROM landed WHERE ronda = 'pv' AND election = 'elecciones_presidente'
        AND coalesce(opcion, '') NOT IN ('Válidamente Emitidos', 'Total Votación')
)
SELECT r.*, coalesce(regexp_extract(r.mesas_d, '[VM]$'), '') AS tipo_mesa,
    ((try_cast(regexp_extract(r.regiones_c, '^-?[0-9]{1,18}$') AS BIGINT) % 100 + 100) % 100)::INT AS reg_cod,
    t.mesa, t.electors AS total_electores
FROM results r JOIN landed t
    ON t.circ_electoral_c = r.circ_electoral_c AND t.locales_c = r.locales_c AND t.mesa = r.mesas_d
WHERE t.ronda = 'pv' AND t.election = 'participacion' AND t.mesa != 'TOTAL'
