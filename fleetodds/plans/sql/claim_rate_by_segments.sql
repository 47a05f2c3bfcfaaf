SELECT snapshot_year, coverage_type, business_type, risk_band, count(*) AS policies,
       sum(target)::BIGINT AS claiming_policies, avg(target) AS claim_rate
FROM (
    SELECT left(snapshot_date::VARCHAR, 4) AS snapshot_year,
           coalesce(coverage_type, '<missing>') AS coverage_type,
           coalesce(business_type, '<missing>') AS business_type,
           coalesce($external_risk_band, '<missing>') AS risk_band,
           target
    FROM ($training_set)
)
GROUP BY CUBE (snapshot_year, coverage_type, business_type, risk_band)
HAVING count(*) > 0
