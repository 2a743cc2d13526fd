WITH tagged AS (SELECT message_id, unnest(mail.tags['campaign']) AS campaign FROM records)
SELECT
    campaign,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (event_class = 'reject') AS rejected,
    count(DISTINCT message_id) FILTER (event_class = 'send') AS sent,
    count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
    count(DISTINCT message_id) FILTER (event_class = 'bounce') AS bounced,
    count(DISTINCT message_id) FILTER (event_class = 'open') AS opened,
    count(DISTINCT message_id) FILTER (event_class = 'click') AS clicked,
    count(DISTINCT message_id) FILTER (event_class = 'complaint') AS complained,
    opened / nullif(delivered, 0) AS open_rate,
    clicked / nullif(delivered, 0) AS click_rate
FROM records
LEFT JOIN (SELECT DISTINCT * FROM tagged WHERE campaign IS NOT NULL) USING (message_id)
WHERE message_id IS NOT NULL
GROUP BY campaign
