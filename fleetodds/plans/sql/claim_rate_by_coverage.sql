SELECT coverage_type, count(*) AS policies, avg((claim_count > 0)::INT) AS claim_rate
FROM policy_train
GROUP BY ALL
