WITH cells AS (
    SELECT policy_id, feature, value FROM ($training_feature_values) WHERE value IS NOT NULL
),
names AS ($numeric_feature_names)
SELECT feature_a, feature_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM names a JOIN names b ON a.feature < b.feature
)
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
           IF(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.policy_id = b.policy_id AND a.feature < b.feature
    GROUP BY ALL
) USING (feature_a, feature_b)
