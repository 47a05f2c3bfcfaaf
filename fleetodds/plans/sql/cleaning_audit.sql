WITH raw AS ($raw_policies),
counts AS (
    SELECT name AS dataset,
           (SELECT count(*) FROM raw WHERE dataset = name) AS raw_rows,
           (SELECT count(*) FROM ($rejected_rows) WHERE dataset = name) AS rejected,
           IF(name = 'train', (SELECT count(*) FROM ($training_set)),
                              (SELECT count(*) FROM ($scoring_set))) AS kept,
           (SELECT count(*) FROM raw
            WHERE dataset = name AND annual_premium < 0) AS negative_premiums,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM ($unknown_business_types)
            WHERE dataset = name) AS unknown_business_rows,
           (SELECT count(*) FROM raw
            WHERE dataset = name
              AND list_bool_or([NOT isfinite(x) FOR x IN [$numeric_columns]])) AS non_finite_rows
    FROM (VALUES ('train'), ('score')) AS datasets (name)
)
SELECT dataset, raw_rows, rejected, raw_rows - rejected - kept AS duplicates_removed, kept,
       negative_premiums, unknown_business_rows, non_finite_rows
FROM counts
