-- The stability index of each part and feature of scoring_side against training_side.
SELECT part, feature, scoring_rows, scoring_values, coalesce(known, 0) AS training_values,
       (scoring_rows - scoring_values) / scoring_rows AS missing_rate,
       IF(known > 0 AND scoring_values > 0, coalesce(psi, 0), NULL) AS population_stability_index,
       coalesce(population_stability_index >= 0.25, false) AS alert
FROM (
    SELECT base, part, feature, count(*) AS scoring_rows, count(value) AS scoring_values
    FROM scoring_side
    GROUP BY ALL
)
LEFT JOIN (SELECT base, feature, count(value) AS known FROM training_side GROUP BY ALL)
    USING (base, feature)
LEFT JOIN (
    SELECT part, feature,
           sum((scoring_share - training_share) * ln(scoring_share / training_share)) AS psi
    FROM ($grouped_bin_shares)
    GROUP BY ALL
) USING (part, feature)
