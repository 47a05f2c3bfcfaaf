WITH training_side AS (SELECT 0 AS base, feature, value FROM ($training_feature_values)),
scoring_side AS (
    SELECT 0 AS base, left(snapshot_date::VARCHAR, 7) AS part, feature, value
    FROM ($scoring_feature_values)
),
labels AS (
    SELECT left(snapshot_date::VARCHAR, 7) AS part, feature, category, label
    FROM ($scoring_categories)
    WHERE feature != 'snapshot_month'
),
months AS (
    SELECT part, feature, count(*) AS policies, avg((category IS NULL)::INT) AS missing_rate
    FROM labels
    GROUP BY ALL
),
training AS (
    SELECT part, feature, label, expected
    FROM months JOIN (
        SELECT feature, label, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS expected
        FROM ($training_categories)
        GROUP BY feature, label
    ) USING (feature)
),
scoring AS (
    SELECT part, feature, label,
           count(*) / sum(count(*)) OVER (PARTITION BY part, feature) AS actual
    FROM labels
    GROUP BY part, feature, label
),
distances AS (
    SELECT part, feature,
           IF(count(expected) > 0, sum(abs(coalesce(expected, 0) - coalesce(actual, 0))) / 2, NULL)
               AS distance
    FROM training FULL JOIN scoring USING (part, feature, label)
    GROUP BY ALL
)
SELECT part AS scoring_month, feature, 'psi' AS measure, population_stability_index AS drift, alert,
       scoring_rows AS policies, missing_rate
FROM ($grouped_stability)
UNION ALL
SELECT part, feature, 'tvd', distance, false, policies, missing_rate
FROM months JOIN distances USING (part, feature)
