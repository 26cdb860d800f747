SELECT ronda, address, fetch_id, fetched_at,
    (SELECT count(*) FROM current_lines l WHERE l.fetch_id = f.fetch_id)::INT AS n_lines
FROM result_fetches f WHERE is_current
