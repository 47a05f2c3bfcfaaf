-- The distinct deciles per base and feature of a relation training_side (base, feature, value).
SELECT *, (row_number() OVER (PARTITION BY base, feature ORDER BY edge) - 1)::INT AS edge_no
FROM (
    SELECT DISTINCT base, feature, unnest([
        sorted[t // 10 + 1] + (sorted[(t + 9) // 10 + 1] - sorted[t // 10 + 1]) * (t % 10) / 10
        FOR t IN [(len(sorted) - 1) * k FOR k IN range(11)]
    ]) AS edge
    FROM (
        SELECT base, feature, list(value ORDER BY value) AS sorted
        FROM training_side
        WHERE value IS NOT NULL
        GROUP BY base, feature
    )
)
