SELECT insured_id, count(*) AS policies,
       count(*) FILTER (WHERE coverage_type = 'AL') AS al_policies,
       count(*) FILTER (WHERE coverage_type = 'APD') AS apd_policies,
       avg(target) AS claim_rate, median(annual_premium) AS median_premium,
       count(*) / sum(count(*)) OVER () AS portfolio_share,
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM ($training_set)
GROUP BY insured_id
