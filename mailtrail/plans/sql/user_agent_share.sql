SELECT
    event_class,
    if(json_type(payload, '$.userAgent') = 'VARCHAR',
       nullif(lower(trim(split_part(payload ->> 'userAgent', '/', 1), ' ')), ''), NULL) AS agent,
    count(*) AS events,
    count(DISTINCT message_id) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY event_class) AS share
FROM log
WHERE event_class IN ('open', 'click')
GROUP BY 1, 2
