SELECT feature, label AS category, count(*) AS policies
FROM ($scoring_categories)
ANTI JOIN ($training_categories) USING (feature, label)
GROUP BY feature, label
