SELECT ronda, election, file_name, nullif(COLUMNS(* EXCLUDE (ronda, election, file_name)), '') AS '\0'
FROM (
    SELECT ronda, election, file_name, COLUMNS('_[cd]$'),
        opcion, partido, votos_text AS votos, porcentaje, electo, mesa, total_electores, total_votantes, participacion
    FROM leaf_rows
)
