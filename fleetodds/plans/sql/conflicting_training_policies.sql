SELECT policy_id, count(*) AS record_count, sum(copies)::BIGINT AS row_count
FROM (
    SELECT policy_id, count(*) AS copies
    FROM ($clean_policy_records)
    WHERE dataset = 'train' AND policy_id IS NOT NULL
    GROUP BY policy_id, snapshot_date, target, $features
)
GROUP BY policy_id
HAVING count(*) > 1
