-- The null rate of every training column and the target, in both tables.
WITH train AS (
    SELECT avg((COLUMNS(* EXCLUDE row_no) IS NULL)::INT)
    FROM (SELECT *, claim_count AS target FROM policy_train)
),
score AS (SELECT avg((COLUMNS(*) IS NULL)::INT) FROM policy_score)
SELECT column_name, train_null_rate, score_null_rate
FROM (FROM train UNPIVOT INCLUDE NULLS (train_null_rate FOR column_name IN (COLUMNS(*))))
LEFT JOIN (FROM score UNPIVOT INCLUDE NULLS (score_null_rate FOR column_name IN (COLUMNS(*))))
    USING (column_name)
