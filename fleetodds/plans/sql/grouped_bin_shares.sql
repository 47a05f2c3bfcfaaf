-- How training_side (base, feature, value) and each part of scoring_side
-- (base, part, feature, value) fill the bins between the training deciles of the same base.
WITH bins AS (
    SELECT base, feature, edge_no AS bin, IF(edge_no > 0, edge, '-inf') AS lower_edge,
           IF(lead(edge, 2) OVER rising IS NULL, 'inf', lead(edge) OVER rising) AS upper_edge
    FROM ($grouped_deciles)
    WINDOW rising AS (PARTITION BY base, feature ORDER BY edge)
    QUALIFY lead(edge) OVER rising IS NOT NULL AND count(*) OVER (PARTITION BY base, feature) >= 3
),
trained AS (
    SELECT base, feature, bin, count(value) AS training_total,
           count(*) FILTER (WHERE value >= lower_edge AND value < upper_edge) AS training_rows
    FROM bins JOIN training_side USING (base, feature)
    GROUP BY ALL
),
scored AS (
    SELECT base, part, feature, bin, count(value) AS scoring_total,
           count(*) FILTER (WHERE value >= lower_edge AND value < upper_edge) AS scoring_rows
    FROM bins JOIN scoring_side USING (base, feature)
    GROUP BY ALL
)
SELECT *, greatest(training_rows / training_total, 1e-6) AS training_share,
       greatest(scoring_rows / scoring_total, 1e-6) AS scoring_share
FROM bins JOIN trained USING (base, feature, bin) JOIN scored USING (base, feature, bin)
WHERE scoring_total > 0
