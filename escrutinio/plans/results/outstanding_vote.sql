WITH walked AS (
    SELECT * FROM paths WHERE election = 'elecciones_presidente' AND level = 'mesas'
), members AS (
    SELECT ronda, 'comunas' AS level, comunas_c AS code, mesas_c FROM walked
    UNION SELECT ronda, 'regiones', regiones_c, mesas_c FROM walked
    UNION SELECT ronda, 'pais', '8056', mesas_c FROM walked
), rolls AS (
    SELECT w.ronda, mesas_c, max(electors) AS electors
    FROM walked w JOIN current_lines l ON l.ronda = w.ronda AND l.code = locales_c AND mesa = mesas_d
    WHERE l.election = 'participacion' AND l.level = 'locales' GROUP BY ALL
), counted AS (
    SELECT ronda, code AS mesas_c, opcion, coalesce(votos, 0) AS votes
    FROM current_lines WHERE is_table AND is_candidate
    QUALIFY max(votos) OVER (PARTITION BY ronda, code) > 0
), progress AS (
    SELECT ronda, level, code, count(*) AS n_tables, count(*) FILTER (done IS NULL) AS n_pending,
        count(*) FILTER (done IS NULL AND electors IS NULL) AS n_unknown,
        coalesce(sum(electors) FILTER (done IS NULL), 0)::BIGINT AS pending_electors
    FROM members LEFT JOIN rolls USING (ronda, mesas_c)
        LEFT JOIN (SELECT DISTINCT ronda, mesas_c, true AS done FROM counted) USING (ronda, mesas_c)
    GROUP BY ALL
), sums AS (
    SELECT ronda, level, code, opcion, sum(votes) AS votes FROM members JOIN counted USING (ronda, mesas_c) GROUP BY ALL
), standings AS (
    SELECT ronda, level, code, first(opcion ORDER BY votes DESC, opcion) AS leader,
        list(votes ORDER BY votes DESC) AS ranked
    FROM sums GROUP BY ALL
)
SELECT progress.*, leader, (coalesce(ranked[1], 0) - coalesce(ranked[2], 0))::BIGINT AS lead_votes,
    n_unknown = 0 AND lead_votes > pending_electors AS decided
FROM progress LEFT JOIN standings USING (ronda, level, code)
