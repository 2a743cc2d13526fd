WITH used AS (
    SELECT event_class, payload, count(*) OVER (PARTITION BY event_class) AS payloads
    FROM log
    WHERE payload IS NOT NULL
)
SELECT
    event_class,
    member.key AS payload_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS events,
    count(*) / max(payloads) AS share
FROM used, json_each(payload) AS member
GROUP BY 1, 2, 3
