SELECT line_id, file_name, dataset,
       record['policy_id'] AS policy_id,
       record['snapshot_date'] AS snapshot_date,
       record['coverage_type'] AS coverage_type,
       record['business_type'] AS business_type,
       record['state'] AS state,
       record['payment_frequency'] AS payment_frequency,
       record['vehicle_count']::BIGINT AS vehicle_count,
       record['vehicle_avg_age']::DOUBLE AS vehicle_avg_age,
       record['driver_count']::BIGINT AS driver_count,
       record['driver_avg_age']::DOUBLE AS driver_avg_age,
       record['years_in_business']::DOUBLE AS years_in_business,
       record['prior_year_mileage_000']::DOUBLE AS prior_year_mileage_000,
       record['prior_apd_claim_count']::BIGINT AS prior_apd_claim_count,
       record['prior_al_claim_count']::BIGINT AS prior_al_claim_count,
       record['prior_loss_amount']::DOUBLE AS prior_loss_amount,
       record['deductible']::DOUBLE AS deductible,
       record['coverage_limit_000']::DOUBLE AS coverage_limit_000,
       record['annual_premium']::DOUBLE AS annual_premium,
       record['risk_score_external']::DOUBLE AS risk_score_external,
       record['num_heavy_vehicles']::BIGINT AS num_heavy_vehicles,
       record['claim_count']::BIGINT AS claim_count
FROM ($parsed_deliveries)
WHERE reason IS NULL
