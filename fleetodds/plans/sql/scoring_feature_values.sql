-- One row per scoring policy and numeric feature.
FROM ($scoring_set) UNPIVOT INCLUDE NULLS (value FOR feature IN ($numeric_features))
