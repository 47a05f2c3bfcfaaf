-- An expression: the band of the external risk score, null for a null score.
(CASE WHEN risk_score_external < 20 THEN '0-19'
      WHEN risk_score_external < 40 THEN '20-39'
      WHEN risk_score_external < 60 THEN '40-59'
      WHEN risk_score_external < 80 THEN '60-79'
      WHEN risk_score_external >= 80 THEN '80-100' END)
