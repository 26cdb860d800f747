WITH bids AS (
    SELECT *, sum(votos) OVER (PARTITION BY ronda, cod_com, pacto) AS total,
        row_number() OVER (PARTITION BY ronda, cod_com, pacto ORDER BY votos DESC, nombre) AS k,
        count(*) FILTER (marked) OVER (PARTITION BY ronda, cod_com) AS seats
    FROM council_totals
)
SELECT ronda, cod_com, pacto, nombre, votos, marked, seats > (
    SELECT count(*) FROM bids rival
    WHERE rival.ronda = own.ronda AND rival.cod_com = own.cod_com
        AND (rival.total * own.k, rival.total, own.pacto, own.k)
            > (own.total * rival.k, own.total, rival.pacto, rival.k)
) AS wins
FROM bids own
