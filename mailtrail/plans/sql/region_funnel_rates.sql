SELECT
    region,
    count(DISTINCT message_id) AS requested,
    count(DISTINCT message_id) FILTER (event_class = 'reject') AS rejected,
    count(DISTINCT message_id) FILTER (event_class = 'send') AS sent,
    count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
    count(DISTINCT message_id) FILTER (event_class = 'bounce') AS bounced,
    count(DISTINCT message_id) FILTER (event_class = 'open') AS opened,
    count(DISTINCT message_id) FILTER (event_class = 'click') AS clicked,
    count(DISTINCT message_id) FILTER (event_class = 'complaint') AS complained,
    delivered / nullif(sent, 0) AS delivery_rate,
    bounced / nullif(sent, 0) AS bounce_rate,
    opened / nullif(delivered, 0) AS open_rate,
    clicked / nullif(delivered, 0) AS click_rate
FROM requested LEFT JOIN mail_log USING (message_id)
GROUP BY region
