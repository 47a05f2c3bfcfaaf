SELECT feature, correlation, abs(correlation) AS absolute_correlation
FROM (SELECT unnest(string_split('$numeric_columns', ', ')) AS feature)
LEFT JOIN (
    SELECT feature,
           nullif(corr(IF(isfinite(value), value, 0), (claim_count > 0)::INT), 'nan') AS correlation
    FROM policy_train UNPIVOT INCLUDE NULLS (value FOR feature IN ($numeric_columns))
    GROUP BY feature
) USING (feature)
