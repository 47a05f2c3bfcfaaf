WITH training_side AS (SELECT 0 AS base, feature, value FROM ($training_feature_values))
SELECT feature, edge_no, edge FROM ($grouped_deciles)
