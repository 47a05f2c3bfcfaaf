WITH raw AS ($raw_policies)
SELECT dataset, row_no, policy_id, insured_id, snapshot_date, (claim_count > 0)::INT AS target,
       $features
FROM ($cleaned_rows)
