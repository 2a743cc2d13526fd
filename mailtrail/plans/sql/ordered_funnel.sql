WITH s1 AS (
    SELECT account, message_id, min(moment) AS started, min(moment) AS reached
    FROM log
    WHERE event_class = 'send' AND COLUMNS(['account', 'message_id', 'moment']) IS NOT NULL
    GROUP BY ALL
),
s2 AS (
    SELECT account, message_id, started, min(moment) AS reached
    FROM s1 JOIN log USING (account, message_id)
    WHERE event_class = 'delivery' AND moment BETWEEN s1.reached AND started + INTERVAL 168 HOUR
    GROUP BY ALL
),
s3 AS (
    SELECT account, message_id, started, min(moment) AS reached
    FROM s2 JOIN log USING (account, message_id)
    WHERE event_class = 'open' AND moment BETWEEN s2.reached AND started + INTERVAL 168 HOUR
    GROUP BY ALL
),
s4 AS (
    SELECT account, message_id, started, min(moment) AS reached
    FROM s3 JOIN log USING (account, message_id)
    WHERE event_class = 'click' AND moment BETWEEN s3.reached AND started + INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT
    account,
    count(*) AS sent,
    count(s2.reached) AS delivered,
    count(s3.reached) AS opened,
    count(s4.reached) AS clicked
FROM s1
LEFT JOIN s2 USING (account, message_id)
LEFT JOIN s3 USING (account, message_id)
LEFT JOIN s4 USING (account, message_id)
GROUP BY account
