WITH scaled AS (
    SELECT *, row_number() OVER (ORDER BY fill_value IS NULL, place) - 1 AS slot
    FROM ($numeric_preparation)
    JOIN ($numeric_feature_names) ON feature = replace(input_name, 'missing:', '')
),
encoded AS (
    SELECT *, (SELECT count(*) FROM scaled) - 1 + row_number() OVER (
        ORDER BY list_position(string_split('$categorical_features', ', '), feature), category_no
    ) AS slot
    FROM ($category_vocabulary)
)
SELECT policy_id, slot::INT AS slot, input_name,
       (IF(fill_value IS NULL, (value IS NULL)::INT, coalesce(value, fill_value)) - mean_value)
           / scale AS input_value
FROM ($scoring_feature_values) JOIN scaled USING (feature)
UNION ALL
SELECT policy_id, slot::INT, encoded.feature || '=' || encoded.category, 1
FROM ($scoring_categories) AS given
JOIN encoded
    ON given.feature = encoded.feature AND coalesce(given.category = encoded.category, is_fill)
