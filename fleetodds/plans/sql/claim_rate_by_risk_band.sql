SELECT $external_risk_band AS risk_band,
       count(*) AS policies, avg((claim_count > 0)::INT) AS claim_rate
FROM policy_train
WHERE NOT isnan(risk_score_external)
GROUP BY ALL
