SELECT sent_at::DATE AS sent_day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 86400e6) AS late_messages,
       count(*) - count(policy_id) AS null_keys,
       count(*) - count($valid_snapshot_date) AS bad_dates,
       count(*) FILTER (WHERE annual_premium < 0) AS negative_premiums,
       count(*) FILTER (
           WHERE $canonical_business_type
               NOT IN ('trucking', 'retail', 'construction', 'service', 'other')
       ) AS unknown_business_messages
FROM ($distinct_messages)
GROUP BY 1
