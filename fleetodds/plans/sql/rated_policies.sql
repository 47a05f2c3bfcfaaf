-- The raw labelled rows whose external score is in range.
SELECT coalesce(coverage_type, '<missing>') AS coverage_type, coalesce(state, '<missing>') AS state,
       risk_score_external, risk_score_external / 100 AS score, (claim_count > 0)::INT AS target
FROM policy_train
WHERE claim_count IS NOT NULL AND risk_score_external BETWEEN 0 AND 100
