WITH clicks AS (
    SELECT message_id, completion_time AS click_time, count(*) AS click_rows
    FROM mail_log
    WHERE event_class = 'click' AND message_id IS NOT NULL AND completion_time IS NOT NULL
    GROUP BY ALL
),
opens AS (
    SELECT DISTINCT message_id, completion_time AS open_time
    FROM mail_log
    WHERE event_class = 'open' AND completion_time IS NOT NULL
)
SELECT clicks.*, open_time, (epoch_us(click_time) - epoch_us(open_time)) / 1e6 AS seconds_since_open
FROM clicks ASOF LEFT JOIN opens ON clicks.message_id = opens.message_id AND click_time >= open_time
