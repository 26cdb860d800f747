WITH overlong AS (
    SELECT fetch_id FROM result_fetches f
    WHERE len(entries) > (SELECT count(*) FROM result_lines l WHERE l.fetch_id = f.fetch_id)
)
SELECT ronda, to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, count(*) AS n_fetches,
    count(reason) AS n_unreadable, count(overlong.fetch_id) AS n_overlong, count(reason) / count(*) AS failure_rate
FROM json_downloads LEFT JOIN overlong USING (fetch_id) WHERE source = 'result_docs' GROUP BY ALL
