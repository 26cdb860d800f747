-- Each named runner's votes in a comuna; a table's votes are divided by the number of its paths.
WITH ways AS (
    SELECT ronda, cod_com, mesas_c, count(*) AS n_paths FROM legacy_tables WHERE tipo_eleccion = 'concejal' GROUP BY ALL
), by_table AS (
    SELECT ronda, cod_com, mesas_c, pacto, nombre, coalesce(sum(votos), 0) // min(n_paths) AS votos,
        count(*) FILTER (mark = '*') > 0 AS marked
    FROM council_runners JOIN ways USING (ronda, cod_com, mesas_c)
    WHERE pacto IS NOT NULL AND nombre IS NOT NULL GROUP BY ALL
)
SELECT ronda, cod_com, pacto, nombre, sum(votos)::BIGINT AS votos, bool_or(marked) AS marked FROM by_table GROUP BY ALL
