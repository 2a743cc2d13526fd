WITH timed AS (
    SELECT
        message_id,
        event_class,
        coalesce(moment, etl_time) AS time,
        if(message_id IS NULL, time, max(time) OVER (PARTITION BY message_id)) AS latest
    FROM log
)
SELECT
    if(latest < TIMESTAMPTZ '2024-12-16 00:00:00Z', 'archive', 'live') AS place,
    (time AT TIME ZONE 'UTC')::DATE AS day,
    event_class,
    count(*) AS events,
    count(DISTINCT message_id) AS messages
FROM timed
GROUP BY ALL
