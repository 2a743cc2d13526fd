SELECT
    day,
    count(*) AS events,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT (bucket, filename)) AS source_files,
    min(etl_time) AS first_loaded,
    max(etl_time) AS last_loaded
FROM log
GROUP BY day
