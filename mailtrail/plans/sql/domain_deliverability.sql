SELECT
    split_part(address, '@', -1) AS domain,
    count(DISTINCT message_id) FILTER (event_class = 'send') AS sent,
    count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
    count(DISTINCT message_id) FILTER (event_class = 'bounce') AS bounced,
    count(DISTINCT message_id)
        FILTER (event_class = 'bounce' AND event_type = 'permanent') AS hard_bounced,
    count(DISTINCT message_id) FILTER (event_class = 'complaint') AS complained,
    bounced / nullif(sent, 0) AS bounce_rate
FROM addressed
WHERE message_id IS NOT NULL AND contains(address, '@') AND domain <> ''
GROUP BY domain
