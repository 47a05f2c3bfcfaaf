WITH training_side AS (SELECT 0 AS base, feature, value FROM ($training_feature_values)),
scoring_side AS (
    WITH raw AS ($distinct_messages)
    SELECT 0 AS base, strftime(sent_at, '%Y-%m') AS part, feature, value
    FROM ($cleaned_rows) UNPIVOT INCLUDE NULLS (value FOR feature IN ($numeric_features))
)
SELECT part AS sent_month, feature, scoring_rows AS messages, missing_rate,
       population_stability_index, alert
FROM ($grouped_stability)
