SELECT dataset, row_no, policy_id,
       CASE WHEN $valid_snapshot_date IS NULL THEN 'bad_date'
            WHEN policy_id IS NULL THEN 'null_key'
            WHEN dataset = 'score'
                 AND policy_id IN (SELECT policy_id FROM ($scoring_key_violations))
                 THEN 'repeated_key'
            WHEN dataset = 'train'
                 AND policy_id IN (SELECT policy_id FROM ($conflicting_training_policies))
                 THEN 'conflict'
            WHEN dataset = 'train' AND claim_count IS NULL THEN 'no_label' END AS reason
FROM ($raw_policies)
WHERE reason IS NOT NULL
