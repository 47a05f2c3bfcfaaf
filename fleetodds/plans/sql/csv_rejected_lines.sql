SELECT line_id, file_name, line_text, reason,
       IF(reason = 'bad_number', first_unreadable, NULL) AS bad_column
FROM ($parsed_deliveries)
WHERE reason IS NOT NULL
