SELECT
    event_class,
    strftime(etl_time AT TIME ZONE 'UTC', 'year=%Y/month=%m/day=%d/hour=%H') AS hour_path,
    count(*) AS records,
    count(DISTINCT (bucket, filename)) AS files,
    count(*) FILTER (lag > 86400) AS late_records,
    max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(etl_time) - epoch_us(moment)) / 1e6 AS lag FROM log)
GROUP BY 1, 2
