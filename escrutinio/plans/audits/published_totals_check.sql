WITH areas AS (
    SELECT ronda, level, code, fetch_id FROM result_fetches
    WHERE is_current AND election = 'elecciones_presidente'
        AND (level = 'pais' OR level IN (SELECT parent_level FROM level_links))
), members AS (
    SELECT DISTINCT a.ronda, a.level, a.code, mesas_c
    FROM areas a JOIN paths p USING (ronda)
    WHERE election = 'elecciones_presidente' AND p.level = 'mesas' AND a.code = CASE a.level
        WHEN 'pais' THEN a.code
        WHEN 'regiones' THEN regiones_c
        WHEN 'circ_senatorial' THEN circ_senatorial_c
        WHEN 'distritos' THEN distritos_c
        WHEN 'comunas' THEN comunas_c
        WHEN 'circ_electoral' THEN circ_electoral_c
        ELSE locales_c
    END
), figures AS (
    SELECT a.ronda, a.level, a.code, opcion, votos AS own, 0 AS below FROM areas a JOIN current_lines USING (fetch_id)
    UNION ALL
    SELECT m.ronda, m.level, m.code, opcion, 0, votos
    FROM members m JOIN current_lines l ON l.ronda = m.ronda AND l.code = mesas_c AND is_table
)
SELECT ronda, level, code, opcion, coalesce(sum(own), 0)::BIGINT AS published,
    coalesce(sum(below), 0)::BIGINT AS summed, published - summed AS difference
FROM figures WHERE opcion IS NOT NULL GROUP BY ronda, level, code, opcion
