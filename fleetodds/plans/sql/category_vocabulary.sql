SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_no,
       count(*) AS policies,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_fill
FROM ($training_categories)
WHERE category IS NOT NULL
GROUP BY feature, category
