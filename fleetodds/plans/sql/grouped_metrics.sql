-- The measures per segment of a relation scored (segment, score, target); AUC is by midranks.
SELECT segment, count(*) AS policy_count, avg(target) AS claim_rate,
       avg(score) AS mean_predicted_risk,
       (sum(midrank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS roc_auc,
       IF(min(target) = 0, avg(precision_rate) FILTER (WHERE target = 1), NULL)
           AS average_precision,
       avg((score - target) ^ 2) AS brier_score,
       avg(((score > 0.5) = (target = 1))::INT) AS accuracy
FROM (
    SELECT *, avg(target) OVER (PARTITION BY segment ORDER BY score DESC) AS precision_rate,
           rank() OVER (PARTITION BY segment ORDER BY score)
               + (count(*) OVER (PARTITION BY segment, score) - 1) / 2 AS midrank
    FROM scored
)
GROUP BY segment
