SELECT *,
       row_number() OVER (ORDER BY claim_rate DESC NULLS FIRST, business_type NULLS FIRST)::INT
           AS rate_rank
FROM (
    SELECT $canonical_business_type AS business_type,
           count(*) AS policies, avg((claim_count > 0)::INT) AS claim_rate
    FROM policy_train
    GROUP BY 1
    HAVING count(*) >= 50
)
