WITH messages AS (
    SELECT
        message_id,
        count(*) FILTER (is_request) AS requests,
        count(*) FILTER (NOT is_request) AS events,
        count(DISTINCT region) AS regions
    FROM (
        SELECT message_id, region, true AS is_request FROM mail_requests
        UNION ALL
        SELECT message_id, NULL, false FROM mail_log
    )
    GROUP BY message_id
)
SELECT
    message_id,
    CASE
        WHEN requests = 0 THEN 'no_request'
        WHEN events = 0 THEN 'no_events'
        WHEN regions > 1 THEN 'region_conflict'
        WHEN requests > 1 THEN 'repeated_request'
    END AS problem,
    requests, events, regions
FROM messages
WHERE message_id IS NOT NULL AND problem IS NOT NULL
