SELECT policy_id, row_no, insured_id, try_cast(snapshot_date AS DATE) AS snapshot_date, $features
FROM ($clean_policy_records)
ANTI JOIN ($rejected_rows) USING (dataset, row_no)
WHERE dataset = 'score'
