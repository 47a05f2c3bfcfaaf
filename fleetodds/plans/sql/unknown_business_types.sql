SELECT dataset, business_type, count(*) AS row_count
FROM (SELECT dataset, $canonical_business_type AS business_type FROM ($raw_policies))
WHERE business_type NOT IN ('trucking', 'retail', 'construction', 'service', 'other')
GROUP BY ALL
