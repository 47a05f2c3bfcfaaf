-- The feed without redeliveries.
SELECT DISTINCT ON (event_id) * FROM policy_feed
