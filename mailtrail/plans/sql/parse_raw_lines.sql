SELECT
    line_id,
    event ->> 'eventType' AS eventType,
    event ->> 'delivery' AS delivery,
    event ->> 'send' AS send,
    event ->> 'reject' AS reject,
    event ->> 'open' AS open,
    event ->> 'bounce' AS bounce,
    event ->> 'click' AS click,
    event ->> 'complaint' AS complaint,
    event ->> '$.mail.timestamp' AS timestamp,
    event ->> '$.mail.source' AS source,
    event ->> '$.mail.sendingAccountId' AS sendingAccountId,
    event ->> '$.mail.messageId' AS messageId,
    if(json_type(event, '$.mail.destination') = 'ARRAY',
       event ->> '$.mail.destination[*]', NULL) AS destination,
    if(json_type(event, '$.mail.headersTruncated') = 'BOOLEAN',
       (event ->> '$.mail.headersTruncated') = 'true', NULL) AS headersTruncated,
    list_sort([
        {'tag': entry.key, 'tag_values': entry.value}
        FOR entry IN map_entries(from_json(event -> '$.mail.tags', '"MAP(VARCHAR, VARCHAR[])"'))
    ]) AS tags,
    from_json(event -> '$.mail.headers', '[{"name": "VARCHAR", "value": "VARCHAR"}]') AS headers,
    if(json_type(event, '$.mail.commonHeaders.from') = 'ARRAY',
       event ->> '$.mail.commonHeaders.from[*]', NULL) AS "from",
    if(json_type(event, '$.mail.commonHeaders.to') = 'ARRAY',
       event ->> '$.mail.commonHeaders.to[*]', NULL) AS "to",
    event ->> '$.mail.commonHeaders.messageId' AS header_id,
    event ->> '$.mail.commonHeaders.subject' AS subject
FROM lines
WHERE event IS NOT NULL
