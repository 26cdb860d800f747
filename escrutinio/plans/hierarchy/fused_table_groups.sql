WITH RECURSIVE labelled AS (
    SELECT ronda, locales_c, mesas_c, ronda || ':' || mesas_c AS id,
        regexp_extract_all(coalesce(first(mesas_d ORDER BY landed_at DESC, row_id DESC), ''), '[0-9]+') AS booths
    FROM vote_rows GROUP BY ALL
), reach AS (
    SELECT ronda, locales_c, mesas_c, id, booths FROM labelled
    UNION
    SELECT r.ronda, r.locales_c, r.mesas_c, t.id, t.booths
    FROM reach r JOIN labelled t ON t.locales_c = r.locales_c AND list_has_any(r.booths, t.booths)
)
SELECT ronda, locales_c, mesas_c, min(id) AS group_id, count(*) AS n_tables,
    len(list_distinct(flatten(list(booths)))) AS n_booths
FROM reach GROUP BY ALL
