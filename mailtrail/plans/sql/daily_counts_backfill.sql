SELECT
    day,
    event_class,
    count(*) AS events,
    count(DISTINCT message_id) AS messages,
    max(max(etl_time)) OVER (PARTITION BY day) >= TIMESTAMPTZ '2025-01-06 00:00:00Z' AS replaced
FROM log
WHERE day IS NOT NULL
GROUP BY day, event_class
