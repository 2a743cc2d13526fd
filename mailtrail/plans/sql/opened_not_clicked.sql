SELECT r.message_id, r.recipient AS request_recipient, request_time, region, m.* EXCLUDE message_id
FROM mail_requests r
JOIN (
    SELECT
        message_id,
        max(mail_to) AS recipient,
        max(moment) AS completion_time,
        count(*) FILTER (event_class = 'reject') AS rejected,
        count(*) FILTER (event_class = 'send') AS sent,
        count(*) FILTER (event_class = 'delivery') AS delivered,
        count(*) FILTER (event_class = 'bounce') AS bounced,
        count(*) FILTER (event_class = 'open') AS opened,
        count(*) FILTER (event_class = 'click') AS clicked,
        count(*) FILTER (event_class = 'complaint') AS complained
    FROM log
    GROUP BY message_id
) m ON r.message_id = m.message_id
WHERE opened > 0 AND clicked = 0
