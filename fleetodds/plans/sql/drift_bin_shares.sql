WITH training_side AS (SELECT 0 AS base, feature, value FROM ($training_feature_values)),
scoring_side AS (SELECT 0 AS base, 0 AS part, feature, value FROM ($scoring_feature_values))
SELECT feature, bin, nullif(lower_edge, '-inf') AS lower_edge,
       nullif(upper_edge, 'inf') AS upper_edge,
       training_rows, scoring_rows, training_share, scoring_share
FROM ($grouped_bin_shares)
