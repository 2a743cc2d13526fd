WITH messages AS (
    SELECT
        message_id,
        list(DISTINCT coalesce(event_class, '')) AS classes,
        max(etl_time) AS last_loaded
    FROM mail_log
    WHERE message_id IS NOT NULL
    GROUP BY message_id
)
SELECT message_id, unnest(list_distinct([
    if(classes && ['delivery', 'bounce', 'open', 'click', 'complaint'] AND 'send' NOT IN classes,
       'no_send', NULL),
    if('send' IN classes AND NOT classes && ['delivery', 'bounce', 'reject'], 'no_outcome', NULL),
    if(classes && ['open', 'click'] AND 'delivery' NOT IN classes, 'read_undelivered', NULL),
    if('click' IN classes AND 'open' NOT IN classes, 'click_without_open', NULL),
    if('delivery' IN classes AND 'bounce' IN classes, 'delivered_and_bounced', NULL)
])) AS anomaly, last_loaded
FROM messages
