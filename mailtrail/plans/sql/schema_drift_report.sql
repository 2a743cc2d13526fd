WITH paths AS (
    SELECT folder, line_id, unnest(list_distinct(list_concat(
        [key FOR key IN json_keys(event) IF key NOT IN (
            'eventType', 'mail',
            'send', 'reject', 'delivery', 'bounce', 'open', 'click', 'complaint'
        )],
        ['mail.' || key FOR key IN json_keys(event, '$.mail') IF key NOT IN (
            'timestamp', 'source', 'sendingAccountId', 'messageId', 'destination',
            'headersTruncated', 'tags', 'headers', 'commonHeaders'
        )],
        ['mail.commonHeaders.' || key FOR key IN json_keys(event, '$.mail.commonHeaders')
            IF key NOT IN ('from', 'to', 'messageId', 'subject')]
    ))) AS path
    FROM lines
)
SELECT folder, path, count(*) AS line_count, min(line_id) AS first_line_id
FROM paths
GROUP BY folder, path
