SELECT
    address,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT account) AS accounts,
    count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
    count(DISTINCT message_id) FILTER (event_class = 'open') AS opened,
    count(DISTINCT message_id) FILTER (event_class = 'click') AS clicked,
    count(DISTINCT message_id) FILTER (event_class = 'bounce') AS bounced,
    count(DISTINCT message_id) FILTER (event_class = 'complaint') AS complained,
    max(completion_time) FILTER (event_class IN ('open', 'click')) AS last_read,
    opened / nullif(delivered, 0) AS open_rate
FROM addressed
WHERE message_id IS NOT NULL
GROUP BY address
