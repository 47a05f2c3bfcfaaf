-- One row per numeric feature, with its place among them.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT string_split('$numeric_features', ', ') AS names)
