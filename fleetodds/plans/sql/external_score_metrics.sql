WITH scored AS (SELECT 0 AS segment, score, target FROM ($rated_policies))
SELECT * EXCLUDE segment REPLACE (coalesce(policy_count, 0) AS policy_count)
FROM (SELECT 0 AS segment)
LEFT JOIN ($grouped_metrics) USING (segment)
