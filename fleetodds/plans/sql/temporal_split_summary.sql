WITH policies AS (
    SELECT *, list_position(['tuning', 'validation', 'test'], period) AS step,
           insured_id IS NOT NULL AND min(step) OVER (PARTITION BY insured_id) < step AS seen_before
    FROM ($training_set)
),
splits (split_name, first_step, last_step) AS (
    VALUES ('tuning', 1, 1), ('validation', 2, 2), ('train', 1, 2), ('test', 3, 3)
)
SELECT split_name, count(policy_id) AS policies, avg(target) AS claim_rate,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT insured_id) AS insureds,
       count(*) FILTER (WHERE seen_before) AS returning_policies
FROM splits LEFT JOIN policies ON step BETWEEN first_step AND last_step
GROUP BY split_name
