SELECT ronda, election, comunas_c, count(DISTINCT file_name) AS n_files, count(*) AS n_records,
    coalesce(sum(if(election = 'participacion', voters, votos)), 0)::BIGINT AS total
FROM csv_records WHERE is_clean GROUP BY ALL
