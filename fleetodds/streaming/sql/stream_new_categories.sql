WITH labels AS (
    SELECT event_id, sent_at, feature, coalesce(category, '<missing>') AS label
    FROM (SELECT * REPLACE ($canonical_business_type AS business_type) FROM ($distinct_messages))
    UNPIVOT INCLUDE NULLS (category FOR feature IN ($category_columns))
)
SELECT feature, label AS category, count(*) AS messages,
       first(event_id ORDER BY sent_at, event_id) AS first_event_id,
       min(sent_at)::DATE AS first_sent_day
FROM labels ANTI JOIN ($training_categories) USING (feature, label)
GROUP BY feature, label
