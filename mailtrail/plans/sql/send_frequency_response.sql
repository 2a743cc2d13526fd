WITH deliveries AS (
    SELECT
        address,
        min(day) FILTER (event_class = 'delivery' AND completion_time IS NOT NULL) AS day,
        bool_or(event_class = 'open') AS was_opened,
        bool_or(event_class = 'click') AS was_clicked,
        bool_or(event_class = 'complaint') AS was_reported
    FROM addressed
    WHERE message_id IS NOT NULL
    GROUP BY address, message_id
),
counted AS (
    SELECT
        *,
        (
            SELECT count(*) FROM deliveries e
            WHERE e.address = d.address AND e.day BETWEEN d.day - 7 AND d.day - 1
        ) AS recent_deliveries,
        day - 7 >= (SELECT (min(etl_time) AT TIME ZONE 'UTC')::DATE FROM mail_log) AS full_history
    FROM deliveries d
    WHERE day IS NOT NULL
)
SELECT
    recent_deliveries,
    full_history,
    count(*) AS delivered,
    count(*) FILTER (was_opened) AS opened,
    count(*) FILTER (was_clicked) AS clicked,
    count(*) FILTER (was_reported) AS complained,
    opened / delivered AS open_rate,
    clicked / delivered AS click_rate,
    complained / delivered AS complaint_rate
FROM counted
GROUP BY recent_deliveries, full_history
