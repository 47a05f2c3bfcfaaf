-- Each table's own codes for its raw categories.
SELECT dataset, feature, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY dataset, feature ORDER BY category) - 1)::INT AS code
FROM ($raw_policies) UNPIVOT (category FOR feature IN (coverage_type, business_type, state))
GROUP BY dataset, feature, category
