SELECT DISTINCT risk_score_external AS threshold,
       (sum(target) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - target) OVER flagged)::BIGINT AS false_positives,
       avg(target) OVER flagged AS precision_rate,
       true_positives / nullif(sum(target) OVER (), 0) AS recall_rate,
       false_positives / nullif(sum(1 - target) OVER (), 0) AS false_positive_rate,
       (true_positives + sum(1 - target) OVER () - false_positives) / count(*) OVER () AS accuracy
FROM ($rated_policies)
WINDOW flagged AS (ORDER BY risk_score_external DESC)
