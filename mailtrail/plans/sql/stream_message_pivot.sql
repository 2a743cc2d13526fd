SELECT
    message_id,
    max(moment) AS completion_time,
    count(*) FILTER (event_class = 'reject') AS rejected,
    count(*) FILTER (event_class = 'send') AS sent,
    count(*) FILTER (event_class = 'delivery') AS delivered,
    count(*) FILTER (event_class = 'bounce') AS bounced,
    count(*) FILTER (event_class = 'open') AS opened,
    count(*) FILTER (event_class = 'click') AS clicked,
    count(*) FILTER (event_class = 'complaint') AS complained
FROM log
WHERE message_id IS NOT NULL
GROUP BY message_id
