WITH ratings AS (
    SELECT dataset, risk_score_external AS value
    FROM ($raw_policies)
    WHERE isfinite(risk_score_external)
),
ranges AS (
    SELECT dataset, count(*) AS n, IF(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high, (high - low) / 25 AS width
    FROM ratings
    GROUP BY dataset
),
bins AS (
    SELECT *, low + bin * width AS lower_edge,
           IF(bin = 24, high, low + (bin + 1) * width) AS upper_edge
    FROM (SELECT *, unnest(range(25))::INT AS bin FROM ranges)
)
SELECT bins.dataset, bin, lower_edge, upper_edge, count(value) AS row_count,
       count(value) / any_value(n * width) AS density
FROM bins
LEFT JOIN ratings
    ON ratings.dataset = bins.dataset AND value >= lower_edge AND (value < upper_edge OR bin = 24)
GROUP BY ALL
