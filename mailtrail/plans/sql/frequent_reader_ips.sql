WITH ips AS (
    SELECT payload ->> 'ipAddress' AS ip, count(*) AS events
    FROM log
    WHERE event_class IN ('open', 'click')
        AND json_type(payload, '$.ipAddress') = 'VARCHAR' AND ip <> ''
    GROUP BY ip
)
SELECT * FROM ips QUALIFY events / sum(events) OVER () >= 0.002
