SELECT dataset, snapshot_date, count(*) AS row_count
FROM ($raw_policies)
WHERE $valid_snapshot_date IS NULL
GROUP BY ALL
