-- Both raw tables as one.
SELECT 'train' AS dataset, * FROM policy_train
UNION ALL BY NAME
SELECT 'score' AS dataset, * FROM policy_score
