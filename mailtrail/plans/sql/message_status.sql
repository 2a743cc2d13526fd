WITH staged AS (
    SELECT
        *,
        list_position(['send', 'reject', 'delivery', 'bounce', 'open', 'click', 'complaint'],
                      event_class) AS stage
    FROM log
)
SELECT message_id, event_class AS status, moment AS status_time, event_type, event_subclass
FROM staged
WHERE message_id IS NOT NULL AND stage > 0
QUALIFY row_number() OVER (
    PARTITION BY message_id
    ORDER BY moment DESC NULLS LAST, stage DESC, event_type DESC, event_subclass DESC
) = 1
