WITH firsts AS (
    SELECT
        message_id,
        event_class,
        list_position(['send', 'reject', 'delivery', 'bounce', 'open', 'click', 'complaint'],
                      event_class) AS stage,
        min(moment) AS reached
    FROM log
    WHERE message_id IS NOT NULL AND moment IS NOT NULL AND stage > 0
    GROUP BY message_id, event_class
),
paths AS (
    SELECT string_agg(event_class, '>' ORDER BY reached, stage) AS path
    FROM firsts
    GROUP BY message_id
)
SELECT path, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
