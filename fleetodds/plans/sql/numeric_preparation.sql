WITH cells AS (
    SELECT feature, value, median(value) OVER (PARTITION BY feature) AS fill,
           bool_or(value IS NULL) OVER (PARTITION BY feature) AS has_gaps
    FROM ($training_feature_values)
),
inputs AS (
    SELECT feature AS input_name, fill AS fill_value, coalesce(value, fill) AS x
    FROM cells WHERE fill IS NOT NULL
    UNION ALL
    SELECT 'missing:' || feature, NULL, (value IS NULL)::INT FROM cells WHERE has_gaps
)
SELECT input_name, fill_value, favg(x) AS mean_value, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM inputs
GROUP BY ALL
