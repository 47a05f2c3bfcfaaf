-- Each policy's newest usable feed message.
SELECT *
FROM policy_feed
WHERE policy_id IS NOT NULL AND $valid_snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY sent_at DESC, event_id DESC) = 1
