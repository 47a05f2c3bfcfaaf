WITH required AS (
    SELECT unnest(string_split(
        'policy_id, snapshot_date, $category_columns, $numeric_columns', ', '))
),
checks (dataset, check_name, violations) AS (
    SELECT 'train', 'missing_columns', count(*)
    FROM (FROM required UNION SELECT 'claim_count'
          EXCEPT SELECT column_name FROM (DESCRIBE policy_train))
    UNION ALL
    SELECT 'score', 'missing_columns', count(*)
    FROM (FROM required EXCEPT SELECT column_name FROM (DESCRIBE policy_score))
    UNION ALL SELECT 'train', 'bad_date', count(*) - count($valid_snapshot_date) FROM policy_train
    UNION ALL SELECT 'score', 'bad_date', count(*) - count($valid_snapshot_date) FROM policy_score
    UNION ALL SELECT 'train', 'null_key', count(*) - count(policy_id) FROM policy_train
    UNION ALL SELECT 'score', 'null_key', count(*) - count(policy_id) FROM policy_score
    UNION ALL SELECT 'score', 'repeated_key', count(policy_id) FROM ($scoring_key_violations)
    UNION ALL SELECT 'train', 'conflict', count(*) FROM ($conflicting_training_policies)
    UNION ALL SELECT 'train', 'no_label', count(*) - count(claim_count) FROM policy_train
)
SELECT *, violations = 0 AS passed FROM checks
