WITH stored AS (
    FROM policy_score
    WHERE row_no NOT IN (SELECT row_no FROM ($rejected_rows) WHERE dataset = 'score')
),
newest AS ($newest_messages)
SELECT policy_id,
       IF(policy_id IN (SELECT policy_id FROM stored), 'updated', 'inserted') AS merge_action,
       event_id, insured_id, snapshot_date, $category_columns, $numeric_columns
FROM newest
UNION ALL
SELECT policy_id, 'kept', NULL, insured_id, snapshot_date, $category_columns, $numeric_columns
FROM stored ANTI JOIN newest USING (policy_id)
