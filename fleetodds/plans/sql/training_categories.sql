-- One row per training policy and categorical feature; label spells null out.
SELECT *, coalesce(category, '<missing>') AS label
FROM ($training_set) UNPIVOT INCLUDE NULLS (category FOR feature IN ($categorical_features))
