WITH training_side AS (SELECT 0 AS base, feature, value FROM ($training_feature_values)),
scoring_side AS (SELECT 0 AS base, 0 AS part, feature, value FROM ($scoring_feature_values))
SELECT feature, population_stability_index, coalesce(alert, false) AS alert, training_missing_rate,
       missing_rate AS scoring_missing_rate
FROM ($numeric_feature_names)
LEFT JOIN ($grouped_stability) USING (feature)
LEFT JOIN (
    SELECT feature, avg((value IS NULL)::INT) AS training_missing_rate
    FROM training_side
    GROUP BY feature
) USING (feature)
