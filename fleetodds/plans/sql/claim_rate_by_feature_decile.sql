SELECT feature, IF(value IS NULL, -1, len([e FOR e IN inner_edges IF e <= value]))::INT AS bin,
       count(*) AS policies, avg(target) AS claim_rate,
       min(value) AS min_value, max(value) AS max_value
FROM ($training_feature_values)
LEFT JOIN (
    SELECT feature, list(edge ORDER BY edge)[2:-2] AS inner_edges
    FROM ($decile_edges)
    GROUP BY feature
) USING (feature)
GROUP BY 1, 2
