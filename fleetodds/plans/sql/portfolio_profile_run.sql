SELECT 'dataset_overview' AS report, dataset AS item, row_count::DOUBLE AS figure
FROM ($dataset_overview)
UNION ALL SELECT 'claim_rate_by_year', snapshot_year, claim_rate FROM ($claim_rate_by_year)
UNION ALL SELECT 'claim_rate_by_coverage', coverage_type, claim_rate FROM ($claim_rate_by_coverage)
UNION ALL SELECT 'claim_rate_by_business', business_type, claim_rate FROM ($claim_rate_by_business)
UNION ALL SELECT 'claim_rate_by_risk_band', risk_band, claim_rate FROM ($claim_rate_by_risk_band)
UNION ALL SELECT 'target_correlations', feature, correlation FROM ($target_correlations)
UNION ALL SELECT 'external_score_histogram', dataset || ':' || bin, density
          FROM ($external_score_histogram)
UNION ALL SELECT 'post_outcome_availability', column_name, score_null_rate
          FROM ($post_outcome_availability)
UNION ALL SELECT 'missingness_report', column_name, train_null_rate FROM ($missingness_report)
