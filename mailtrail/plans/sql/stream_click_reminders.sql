WITH used AS (
    SELECT * FROM mail_log
    WHERE event_class IN ('open', 'click') AND message_id IS NOT NULL
)
SELECT
    message_id,
    min(completion_time) FILTER (event_class = 'open') AS opened_at,
    opened_at + INTERVAL 24 HOUR AS due_at
FROM used
GROUP BY message_id
HAVING due_at <= (SELECT max(completion_time) FROM used)
    AND coalesce(min(completion_time) FILTER (event_class = 'click') > due_at, true)
