SELECT
    message_id,
    max(moment) AS completion_time,
    count(*) FILTER (event_class = 'reject') AS rejected,
    count(*) FILTER (event_class = 'send') AS sent,
    count(*) FILTER (event_class = 'delivery') AS delivered,
    count(*) FILTER (event_class = 'bounce') AS bounced,
    count(*) FILTER (event_class = 'open') AS opened,
    count(*) FILTER (event_class = 'click') AS clicked,
    count(*) FILTER (event_class = 'complaint') AS complained,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'kept'
    END AS change
FROM (
    SELECT message_id, event_class, moment, false AS is_new FROM log
    UNION ALL
    SELECT message_id, event_class, coalesce(completion_time, handover), true
    FROM records
    WHERE payload IS NOT NULL
)
WHERE message_id IS NOT NULL
GROUP BY message_id
