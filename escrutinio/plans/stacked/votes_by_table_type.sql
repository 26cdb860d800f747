WITH sums AS (
    SELECT ronda, regiones_c, coalesce(regexp_extract(mesas_d, '[VM]$'), '') AS tipo_mesa, opcion,
        coalesce(sum(votos), 0)::BIGINT AS votos
    FROM standing_votes WHERE is_candidate GROUP BY ALL
)
SELECT *, votos / nullif(sum(votos) OVER (PARTITION BY ronda, regiones_c, tipo_mesa), 0) AS share,
    sum(votos) OVER (PARTITION BY ronda, regiones_c, opcion)
        / nullif(sum(votos) OVER (PARTITION BY ronda, regiones_c), 0) AS region_share
FROM sums
