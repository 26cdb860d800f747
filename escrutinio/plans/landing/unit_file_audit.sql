WITH audited AS (
    SELECT *, [label FOR label IN labels IF NOT starts_with(label, 'Unnamed')] AS named FROM csv_files
)
SELECT ronda, election, file_name, status, len(records) AS n_records, len(labels)::INT AS n_columns,
    (len(labels) - len(named))::INT AS n_unnamed, array_to_string(named, '|') AS header
FROM audited
