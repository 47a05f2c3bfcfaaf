SELECT policy_id, outcome_id, valued_at::DATE AS valued_day, claim_count, total_loss_amount,
       claim_status_current_period, (claim_count > 0)::INT AS target
FROM claim_outcomes
WHERE policy_id IS NOT NULL AND claim_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY valued_at DESC, outcome_id DESC) = 1
