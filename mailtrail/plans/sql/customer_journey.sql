WITH asked AS (
    SELECT address, message_id, min(request_time) AS request_time, min(region) AS region
    FROM (SELECT *, lower(trim(unnest(recipient), ' ')) AS address FROM mail_requests)
    WHERE message_id IS NOT NULL AND address <> ''
    GROUP BY ALL
),
times AS (
    SELECT
        message_id,
        min(moment) FILTER (event_class = 'reject') AS rejected_at,
        min(moment) FILTER (event_class = 'send') AS sent_at,
        min(moment) FILTER (event_class = 'delivery') AS delivered_at,
        min(moment) FILTER (event_class = 'bounce') AS bounced_at,
        min(moment) FILTER (event_class = 'open') AS opened_at,
        min(moment) FILTER (event_class = 'click') AS clicked_at,
        min(moment) FILTER (event_class = 'complaint') AS complained_at
    FROM log
    GROUP BY message_id
)
SELECT
    address,
    message_id,
    row_number() OVER (PARTITION BY address ORDER BY request_time NULLS LAST, message_id) AS step,
    request_time,
    region,
    times.* EXCLUDE message_id
FROM asked LEFT JOIN times USING (message_id)
