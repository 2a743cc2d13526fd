SELECT
    account, event_class, event_type, event_subclass,
    count(DISTINCT message_id) AS messages,
    messages / sum(messages) OVER (PARTITION BY account, event_class) AS share
FROM mail_log
WHERE message_id IS NOT NULL AND event_class IN ('bounce', 'complaint')
GROUP BY account, event_class, event_type, event_subclass
