SELECT policy_id, count(*) AS row_count
FROM policy_score
GROUP BY policy_id
HAVING count(*) > 1 OR policy_id IS NULL
