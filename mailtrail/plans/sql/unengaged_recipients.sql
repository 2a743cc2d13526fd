WITH used AS (SELECT * FROM addressed WHERE message_id IS NOT NULL AND completion_time IS NOT NULL),
readers AS (
    SELECT address, max(completion_time) AS last_read
    FROM used WHERE event_class IN ('open', 'click') GROUP BY address
),
deliveries AS (
    SELECT address, min(completion_time) AS delivered_at
    FROM used WHERE event_class = 'delivery' GROUP BY address, message_id
)
SELECT
    address,
    last_read,
    count(*) AS unread,
    min(delivered_at) AS first_unread,
    max(delivered_at) AS last_unread
FROM deliveries LEFT JOIN readers USING (address)
WHERE last_read IS NULL OR delivered_at > last_read
GROUP BY address, last_read
HAVING unread >= 5
