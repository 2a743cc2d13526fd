WITH messages AS (
    SELECT
        account,
        min(completion_time) FILTER (event_class = 'delivery') AS delivered_at,
        min(completion_time) FILTER (event_class = 'open') AS opened_at
    FROM mail_log
    WHERE account IS NOT NULL AND message_id IS NOT NULL
    GROUP BY account, message_id
),
watched AS (
    SELECT
        account,
        opened_at,
        greatest(
            epoch_us(coalesce(opened_at, (SELECT max(etl_time) FROM mail_log)))
                - epoch_us(delivered_at),
            0
        ) // 3600000000 AS hour
    FROM messages
    WHERE delivered_at IS NOT NULL
),
hours AS (
    SELECT
        account,
        hour,
        (SELECT count(*) FROM watched w WHERE w.account = o.account AND w.hour >= o.hour) AS waiting,
        count(*) AS opened
    FROM watched o
    WHERE opened_at IS NOT NULL
    GROUP BY account, hour
)
SELECT
    *,
    1 - product(1 - opened / waiting) OVER (PARTITION BY account ORDER BY hour) AS opened_share
FROM hours
