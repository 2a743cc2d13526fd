SELECT
    account,
    to_timestamp((floor(epoch(completion_time) / 21600) - back) * 21600) AS window_start,
    count(*) FILTER (event_class = 'delivery') AS delivered,
    count(*) FILTER (event_class = 'bounce') AS bounced,
    bounced / (delivered + bounced) AS bounce_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM mail_log)
WHERE event_class IN ('delivery', 'bounce') AND account IS NOT NULL AND completion_time IS NOT NULL
GROUP BY 1, 2
HAVING bounced >= 3 AND 5 * bounced >= delivered + bounced
