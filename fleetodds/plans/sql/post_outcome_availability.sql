SELECT *
FROM ($column_null_rates)
WHERE column_name IN ('first_claim_reported_date', 'claim_paid_amount_current_period',
                      'claim_status_current_period', 'days_to_first_claim_report')
