WITH attempts AS (
    SELECT *
    FROM outcomes
    WHERE in_log AND account IS NOT NULL AND (event_class = 'delivery' OR event_type = 'transient')
),
failed AS (
    SELECT account, address, message_id, max(completion_time) AS bounced_at
    FROM attempts
    GROUP BY account, address, message_id
    HAVING bool_and(event_class = 'bounce')
)
SELECT f.*, max(o.completion_time) AS last_delivery
FROM failed f JOIN attempts o ON o.account = f.account AND o.address = f.address
WHERE o.event_class = 'delivery' AND o.completion_time > f.bounced_at
    AND NOT EXISTS (SELECT 1 FROM blocking b WHERE b.account = f.account AND b.address = f.address)
GROUP BY f.account, f.address, f.message_id, f.bounced_at
