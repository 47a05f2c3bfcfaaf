SELECT name AS dataset, count(row_no) AS row_count, any_value(columns)::INT AS column_count,
       min(snapshot_date) AS min_snapshot, max(snapshot_date) AS max_snapshot,
       min($valid_snapshot_date) AS first_valid_date,
       max($valid_snapshot_date) AS last_valid_date,
       avg((claim_count > 0)::INT) AS claim_rate
FROM (
    SELECT 'train' AS name, count(*) AS columns FROM (DESCRIBE policy_train)
    UNION ALL
    SELECT 'score', count(*) - 1 FROM (DESCRIBE policy_score)
)
LEFT JOIN ($raw_policies) ON dataset = name
GROUP BY name
