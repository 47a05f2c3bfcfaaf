SELECT left(snapshot_date, 4) AS snapshot_year,
       coalesce(coverage_type, '<missing>') AS coverage_type,
       count(*) AS policies, count(target) AS labelled_policies, avg(target) AS claim_rate
FROM ($newest_messages)
LEFT JOIN ($stream_latest_outcomes) USING (policy_id)
GROUP BY 1, 2
