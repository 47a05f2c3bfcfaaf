-- Every non-empty data line with its required fields by name, and any reason to reject it.
WITH lines AS ($delivered_fields),
cells AS (
    SELECT line.*, header.fields AS names,
           unnest(string_split('policy_id, snapshot_date, $category_columns, $numeric_columns'
               || IF(line.dataset = 'train', ', claim_count', ''), ', ')) AS name
    FROM lines AS line
    JOIN lines AS header ON header.file_name = line.file_name AND header.is_header
    WHERE NOT line.is_header AND line.text != ''
),
checked AS (
    SELECT *, nullif(fields[list_position(names, name)], '') AS field,
           CASE WHEN name LIKE '%_count' OR name = 'num_heavy_vehicles'
                THEN regexp_full_match(field, '[+-]?[0-9]+')
                     AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN list_contains(string_split('$numeric_columns', ', '), name)
                THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
                ELSE true END AS readable
    FROM cells
)
SELECT line_id, file_name, dataset, line_text, map(list(name), list(field)) AS record,
       min(name) FILTER (WHERE field IS NOT NULL AND NOT readable) AS first_unreadable,
       CASE WHEN file_name IN (SELECT file_name FROM ($csv_missing_columns)) THEN 'missing_columns'
            WHEN bool_or(len(fields) IS DISTINCT FROM len(names)) THEN 'malformed'
            WHEN first_unreadable IS NOT NULL THEN 'bad_number' END AS reason
FROM checked
GROUP BY line_id, file_name, dataset, line_text
