WITH training AS ($training_set),
labels AS (SELECT policy_id, target AS label FROM ($stream_latest_outcomes))
SELECT policy_id, IF(label != target, 'relabelled', 'kept') AS merge_action, snapshot_date,
       coalesce(label, target) AS target, $features
FROM training LEFT JOIN labels USING (policy_id)
UNION ALL
SELECT policy_id, 'inserted', snapshot_date, label, $features
FROM ($scoring_set) JOIN labels USING (policy_id) ANTI JOIN training USING (policy_id)
