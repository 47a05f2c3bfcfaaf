-- One row per training policy and numeric feature.
FROM ($training_set) UNPIVOT INCLUDE NULLS (value FOR feature IN ($numeric_features))
