WITH training_side AS (
    SELECT coalesce(state, '<missing>') AS base, feature, value FROM ($training_feature_values)
),
scoring_side AS (
    SELECT coalesce(state, '<missing>') AS base, base AS part, feature, value
    FROM ($scoring_feature_values)
)
SELECT part AS state, feature, training_values, scoring_values, population_stability_index, alert
FROM ($grouped_stability)
