WITH sent AS (
    SELECT message_id, min(handover) AT TIME ZONE 'UTC' AS send_time
    FROM log
    GROUP BY message_id
    HAVING send_time IS NOT NULL AND bool_or(event_class = 'delivery')
)
SELECT
    isodow(send_time)::INT AS weekday,
    hour(send_time)::INT AS hour,
    count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
    count(DISTINCT message_id) FILTER (event_class = 'open') AS opened,
    count(DISTINCT message_id) FILTER (event_class = 'click') AS clicked,
    opened / nullif(delivered, 0) AS open_rate,
    clicked / nullif(delivered, 0) AS click_rate
FROM sent JOIN mail_log USING (message_id)
GROUP BY 1, 2
