-- The newest stacked turnout row of each labelled table.
SELECT *,
    try_cast(regexp_extract(translate(total_electores, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS electors,
    try_cast(regexp_extract(translate(total_votantes, '. ', ''), '^[0-9]{1,12}$') AS BIGINT) AS voters
FROM turnout_rows WHERE mesa != 'TOTAL'
QUALIFY row_number() OVER (
    PARTITION BY ronda, circ_electoral_c, locales_c, mesa ORDER BY landed_at DESC, row_id DESC
) = 1
