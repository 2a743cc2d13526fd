SELECT
    message_id,
    mail_to AS recipient,
    moment AS completion_time,
    if(event_class = 'reject', 1, 0) AS rejected,
    if(event_class = 'send', 1, 0) AS sent,
    if(event_class = 'delivery', 1, 0) AS delivered,
    if(event_class = 'bounce', 1, 0) AS bounced,
    if(event_class = 'open', 1, 0) AS opened,
    if(event_class = 'complaint', 1, 0) AS complained,
    if(event_class = 'click', 1, 0) AS clicked
FROM log
