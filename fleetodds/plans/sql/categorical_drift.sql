WITH training AS (
    SELECT feature, label, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS expected
    FROM ($training_categories)
    GROUP BY feature, label
),
scoring AS (
    SELECT feature, label, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS actual
    FROM ($scoring_categories)
    GROUP BY feature, label
)
SELECT feature,
       IF(count(expected) > 0 AND count(actual) > 0,
          sum(abs(coalesce(expected, 0) - coalesce(actual, 0))) / 2, NULL)
           AS total_variation_distance,
       coalesce(list(label ORDER BY label) FILTER (WHERE expected IS NULL AND actual > 0), [])
           AS new_scoring_categories
FROM (SELECT unnest(string_split('$categorical_features', ', ')) AS feature)
LEFT JOIN (FROM training FULL JOIN scoring USING (feature, label)) USING (feature)
GROUP BY feature
