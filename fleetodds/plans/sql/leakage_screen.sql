WITH cells AS (
    SELECT dataset, column_name, claim_count > 0 AS positive, IF(isfinite(raw), raw, NULL) AS value
    FROM ($raw_policies) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        $numeric_columns, has_safety_program, late_payment_count,
        claim_paid_amount_current_period, days_to_first_claim_report, total_loss_amount))
),
ranked AS (
    SELECT column_name, positive,
           rank() OVER (PARTITION BY column_name ORDER BY value)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS midrank
    FROM cells
    WHERE positive IS NOT NULL AND value IS NOT NULL
),
ranking AS (
    SELECT column_name, count(*) FILTER (WHERE positive) AS p, count(*) - p AS n,
           (sum(midrank) FILTER (WHERE positive) - p * (p + 1) / 2) / nullif(p * n, 0) AS value_auc
    FROM ranked
    GROUP BY column_name
)
SELECT column_name, any_value(value_auc) AS value_auc,
       avg((value IS NOT NULL)::INT) FILTER (WHERE positive) AS present_rate_positive,
       avg((value IS NOT NULL)::INT) FILTER (WHERE NOT positive) AS present_rate_negative,
       avg((value IS NOT NULL)::INT) FILTER (WHERE dataset = 'score') AS present_rate_scoring
FROM (
    SELECT unnest(string_split('$numeric_columns', ', ') || [
        'has_safety_program', 'late_payment_count', 'claim_paid_amount_current_period',
        'days_to_first_claim_report', 'total_loss_amount']) AS column_name
)
LEFT JOIN cells USING (column_name)
LEFT JOIN ranking USING (column_name)
GROUP BY column_name
