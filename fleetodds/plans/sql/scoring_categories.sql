-- One row per scoring policy and categorical feature; label spells null out.
SELECT *, coalesce(category, '<missing>') AS label
FROM ($scoring_set) UNPIVOT INCLUDE NULLS (category FOR feature IN ($categorical_features))
