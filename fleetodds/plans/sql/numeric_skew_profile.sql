SELECT feature, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value,
       IF(min_value = max_value, 0, sqrt(avg(deviation ^ 2))) AS std_dev,
       avg(deviation ^ 3) / nullif(std_dev, 0) ^ 3 AS skewness
FROM ($numeric_feature_names)
LEFT JOIN (
    SELECT feature, value, value - avg(value) OVER (PARTITION BY feature) AS deviation
    FROM ($training_feature_values)
) USING (feature)
GROUP BY feature
