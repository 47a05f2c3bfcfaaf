SELECT file_name, column_name
FROM (
    SELECT *, unnest(string_split(
        'policy_id, snapshot_date, $category_columns, $numeric_columns'
            || IF(dataset = 'train', ', claim_count', ''), ', ')) AS column_name
    FROM ($delivered_fields)
    WHERE is_header
)
WHERE list_contains(fields, column_name) IS NOT TRUE
