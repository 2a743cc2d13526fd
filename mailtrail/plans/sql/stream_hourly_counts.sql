SELECT
    date_trunc('hour', moment AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    account,
    event_class,
    count(*) AS events,
    count(*) FILTER (etl_time > moment + INTERVAL 24 HOUR) AS late_events
FROM log
WHERE moment IS NOT NULL
GROUP BY 1, 2, 3
