SELECT
    CASE grouping(account, day) WHEN 0 THEN 'day' WHEN 1 THEN 'account' ELSE 'total' END AS level,
    account,
    day,
    count(DISTINCT message_id) AS messages,
    count(*) FILTER (event_class = 'reject') AS rejected,
    count(*) FILTER (event_class = 'send') AS sent,
    count(*) FILTER (event_class = 'delivery') AS delivered,
    count(*) FILTER (event_class = 'bounce') AS bounced,
    count(*) FILTER (event_class = 'open') AS opened,
    count(*) FILTER (event_class = 'click') AS clicked,
    count(*) FILTER (event_class = 'complaint') AS complained
FROM log
GROUP BY ROLLUP (account, day)
HAVING count(*) > 0
