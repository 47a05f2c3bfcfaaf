WITH scored AS (SELECT [coverage_type, state] AS segment, score, target FROM ($rated_policies))
SELECT segment[1] AS coverage_type, segment[2] AS state, * EXCLUDE (segment, accuracy)
FROM ($grouped_metrics)
