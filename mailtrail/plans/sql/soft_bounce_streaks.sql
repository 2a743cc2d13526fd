WITH attempts AS (
    SELECT
        address,
        message_id,
        min(completion_time) AS tried,
        bool_and(event_class = 'bounce') AS failed
    FROM addressed
    WHERE message_id IS NOT NULL AND completion_time IS NOT NULL
        AND (event_class = 'delivery' OR (event_class = 'bounce' AND event_type = 'transient'))
    GROUP BY address, message_id
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY address ORDER BY tried, message_id) AS place,
        row_number() OVER (PARTITION BY address, failed ORDER BY tried, message_id) AS among_like,
        count(*) OVER (PARTITION BY address) AS last_place
    FROM attempts
)
SELECT
    address,
    arg_min(message_id, place) AS first_message_id,
    min(tried) AS first_time,
    max(tried) AS last_time,
    count(*) AS attempts,
    bool_or(place = last_place) AS ongoing
FROM numbered
WHERE failed
GROUP BY address, place - among_like
HAVING count(*) >= 3
