WITH times AS (
    SELECT message_id, event_class AS point, min(moment) AS reached
    FROM log
    WHERE event_class IN ('send', 'delivery', 'open', 'click')
    GROUP BY ALL
    UNION ALL
    SELECT message_id, 'request', request_time FROM requested
),
durations AS (
    SELECT
        region,
        a.point || '_to_' || b.point AS stage,
        (epoch_us(b.reached) - epoch_us(a.reached)) / 1e6 AS seconds
    FROM requested JOIN times a USING (message_id) JOIN times b USING (message_id)
)
SELECT
    region,
    stage,
    count(*) AS messages,
    quantile_cont(seconds, 0.5) AS p50,
    quantile_cont(seconds, 0.9) AS p90,
    quantile_cont(seconds, 0.99) AS p99
FROM durations
WHERE seconds >= 0
    AND stage IN ('request_to_send', 'send_to_delivery', 'delivery_to_open', 'open_to_click')
GROUP BY region, stage
