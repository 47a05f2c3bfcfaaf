SELECT policy_id, row_no, insured_id, try_cast(snapshot_date AS DATE) AS snapshot_date,
       CASE WHEN snapshot_date < '2021-01-01' THEN 'tuning'
            WHEN snapshot_date < '2022-01-01' THEN 'validation'
            ELSE 'test' END AS period,
       target, $features
FROM ($clean_policy_records)
ANTI JOIN ($rejected_rows) USING (dataset, row_no)
WHERE dataset = 'train'
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY row_no) = 1
