WITH numbers AS (
    SELECT dataset, row_no, $numeric_columns,
           late_payment_count, claim_paid_amount_current_period, days_to_first_claim_report
    FROM ($raw_policies)
),
coded AS (
    SELECT dataset, row_no, policy_id,
           IF(dataset = 'train', (coalesce(claim_count, 0) > 0)::INT, NULL) AS target,
           IF(coverage_type IS NULL, -1,
              dense_rank() OVER (PARTITION BY dataset ORDER BY coverage_type) - 1)::INT
               AS coverage_code,
           IF(business_type IS NULL, -1,
              dense_rank() OVER (PARTITION BY dataset ORDER BY business_type) - 1)::INT
               AS business_code,
           IF(state IS NULL, -1,
              dense_rank() OVER (PARTITION BY dataset ORDER BY state) - 1)::INT
               AS state_code
    FROM ($raw_policies)
)
SELECT *
FROM coded
JOIN (
    SELECT dataset, IF(isfinite(COLUMNS(* EXCLUDE dataset)), COLUMNS(* EXCLUDE dataset), 0)
    FROM numbers
) USING (dataset, row_no)
