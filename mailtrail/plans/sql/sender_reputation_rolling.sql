WITH events AS (
    SELECT account, event_class, min(day) AS event_day
    FROM log
    WHERE COLUMNS(['account', 'message_id', 'moment']) IS NOT NULL
        AND event_class IN ('send', 'bounce', 'complaint')
    GROUP BY account, message_id, event_class
)
SELECT
    account,
    day,
    count(*) FILTER (event_class = 'send') AS sent,
    count(*) FILTER (event_class = 'bounce') AS bounced,
    count(*) FILTER (event_class = 'complaint') AS complained,
    bounced / nullif(sent, 0) AS bounce_rate,
    complained / nullif(sent, 0) AS complaint_rate
FROM (SELECT DISTINCT account, event_day AS day FROM events) JOIN events USING (account)
WHERE event_day BETWEEN day - 6 AND day
GROUP BY account, day
