WITH RECURSIVE links AS (
    SELECT DISTINCT address, payload ->> 'ipAddress' AS ip
    FROM addressed
    WHERE event_class IN ('open', 'click')
        AND json_type(payload, '$.ipAddress') = 'VARCHAR' AND ip <> ''
),
personal AS (
    SELECT * FROM links
    QUALIFY count(*) OVER (PARTITION BY ip) <= 10 AND count(*) OVER (PARTITION BY address) <= 10
),
reachable AS (
    SELECT address, address AS other FROM links
    UNION
    SELECT reachable.address, b.address
    FROM reachable JOIN personal a ON a.address = other JOIN personal b ON a.ip = b.ip
)
SELECT address, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY address
