-- The rows of a relation named raw, repaired and with the derived features.
SELECT *,
       strftime($valid_snapshot_date, '%m') AS snapshot_month,
       ln(1 + IF(vehicle_count < 0, 0, vehicle_count::DOUBLE)) AS log_vehicle_count,
       ln(1 + IF(driver_count < 0, 0, driver_count::DOUBLE)) AS log_driver_count,
       ln(1 + IF(prior_year_mileage_000 < 0, 0, prior_year_mileage_000)) AS log_prior_year_mileage,
       ln(1 + IF(prior_loss_amount < 0, 0, prior_loss_amount)) AS log_prior_loss_amount,
       ln(1 + annual_premium) AS log_annual_premium
FROM (
    SELECT * REPLACE (
        CASE WHEN $canonical_business_type IN ('trucking', 'retail', 'construction', 'service')
             THEN $canonical_business_type
             WHEN business_type IS NOT NULL THEN 'other' END AS business_type,
        IF(isfinite(vehicle_avg_age), vehicle_avg_age, NULL) AS vehicle_avg_age,
        IF(isfinite(driver_avg_age), driver_avg_age, NULL) AS driver_avg_age,
        IF(isfinite(years_in_business), years_in_business, NULL) AS years_in_business,
        IF(isfinite(prior_year_mileage_000), prior_year_mileage_000, NULL)
            AS prior_year_mileage_000,
        IF(isfinite(prior_loss_amount), prior_loss_amount, NULL) AS prior_loss_amount,
        IF(isfinite(deductible), deductible, NULL) AS deductible,
        IF(isfinite(coverage_limit_000), coverage_limit_000, NULL) AS coverage_limit_000,
        IF(isfinite(annual_premium) AND annual_premium >= 0, annual_premium, NULL)
            AS annual_premium,
        IF(isfinite(risk_score_external), risk_score_external, NULL) AS risk_score_external)
    FROM raw
)
