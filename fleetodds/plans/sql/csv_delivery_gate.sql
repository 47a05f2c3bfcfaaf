WITH raw AS ($csv_policy_load),
records AS (
    SELECT DISTINCT file_name, policy_id, snapshot_date, claim_count > 0, $features
    FROM ($cleaned_rows)
),
faults (file_name, precedence, fault) AS (
    SELECT file_name, 1, 'missing_columns' FROM ($csv_missing_columns)
    UNION SELECT file_name, 2, 'unreadable' FROM ($csv_rejected_lines)
    UNION SELECT file_name, 3, 'bad_date' FROM raw WHERE $valid_snapshot_date IS NULL
    UNION SELECT file_name, 4, 'null_key' FROM raw WHERE policy_id IS NULL
    UNION SELECT file_name, 5, 'repeated_key' FROM raw WHERE dataset = 'score'
          GROUP BY file_name, policy_id HAVING count(*) > 1
    UNION SELECT file_name, 6, 'conflict' FROM records
          GROUP BY file_name, policy_id HAVING count(*) > 1
)
SELECT file_name, dataset, count(*) FILTER (WHERE NOT is_header AND text != '') AS data_lines,
       coalesce(any_value(first_fault), 'passed') AS verdict
FROM ($delivered_fields)
LEFT JOIN (
    SELECT file_name, arg_min(fault, precedence) AS first_fault FROM faults GROUP BY file_name
) USING (file_name)
GROUP BY file_name, dataset
