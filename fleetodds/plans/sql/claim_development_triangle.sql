WITH cohorts AS (
    SELECT policy_id, date_trunc('quarter', snapshot_date)::DATE AS quarter_start
    FROM ($scoring_set)),
statements AS (SELECT *, date_trunc('quarter', received_at)::DATE AS arrived FROM claim_outcomes),
known AS (
    SELECT quarter_start, known_quarter, claim_count, total_loss_amount
    FROM cohorts
    JOIN (SELECT DISTINCT arrived AS known_quarter FROM statements)
        ON known_quarter >= quarter_start
    LEFT JOIN statements s
        ON s.policy_id = cohorts.policy_id AND arrived <= known_quarter AND claim_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cohorts.policy_id, known_quarter ORDER BY valued_at DESC, outcome_id DESC) = 1)
SELECT quarter_start, known_quarter, count(*) AS policies, count(claim_count) AS labelled_policies,
    count(*) FILTER (claim_count > 0) AS claiming_policies,
    avg((claim_count > 0)::INT) AS claim_rate,
    coalesce(sum(total_loss_amount) FILTER (isfinite(total_loss_amount)), 0) AS reported_loss
FROM known GROUP BY ALL
