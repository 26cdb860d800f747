SELECT ronda, election, level, code, fetch_id,
    (
        SELECT coalesce(sum(votos), 0) FROM current_lines l WHERE l.fetch_id = f.fetch_id AND is_candidate
    )::BIGINT AS votos
FROM result_fetches f ANTI JOIN paths USING (ronda, election, level, code)
WHERE is_current AND (level = 'regiones' OR level IN (SELECT level FROM level_links))
