WITH time_format AS (
    SELECT '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?' AS iso, '(Z|[+-]\d\d:\d\d)' AS zone
),
log AS (
    SELECT
        mail_log.*,
        CASE
            WHEN regexp_full_match(mail_time, iso || zone)
                THEN try_cast(mail_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(mail_time, iso)
                THEN try_cast(mail_time || 'Z' AS TIMESTAMPTZ)
        END AS handover,
        coalesce(completion_time, handover) AS moment,
        (moment AT TIME ZONE 'UTC')::DATE AS day,
        CASE WHEN json_type(try_cast(event_data AS JSON)) = 'OBJECT' THEN event_data END AS payload,
        list_distinct([lower(trim(a, ' ')) FOR a IN mail_to IF trim(a, ' ') <> '']) AS addresses
    FROM mail_log, time_format
),
addressed AS (
    SELECT *, unnest(addresses) AS address FROM log
),
blocking AS (
    SELECT account, event_class, completion_time, lower(trim(named ->> '$', ' ')) AS address
    FROM (
        SELECT *, unnest(try_cast(event_recipients AS JSON) -> '$[*].emailAddress') AS named
        FROM mail_log
        WHERE account IS NOT NULL AND completion_time IS NOT NULL
            AND (event_class = 'complaint' OR (event_class = 'bounce' AND event_type = 'permanent'))
    )
    WHERE json_type(named) = 'VARCHAR' AND address <> ''
),
outcomes AS (
    SELECT * EXCLUDE (named), lower(trim(named ->> '$', ' ')) AS address
    FROM (
        SELECT *, unnest(if(
            event_class = 'bounce',
            try_cast(event_recipients AS JSON) -> '$[*].emailAddress',
            try_cast(event_data AS JSON) -> '$.recipients[*]'
        )) AS named
        FROM (SELECT *, true AS in_log FROM mail_log UNION ALL SELECT *, false FROM mail_history)
        WHERE event_class IN ('delivery', 'bounce')
            AND message_id IS NOT NULL AND completion_time IS NOT NULL
    )
    WHERE json_type(named) = 'VARCHAR' AND address <> ''
),
requested AS (
    SELECT message_id, min(region) AS region, min(request_time) AS request_time
    FROM mail_requests
    WHERE message_id IS NOT NULL
    GROUP BY message_id
),
records AS (
    SELECT
        mail_records.*,
        raw_event.mail AS mail,
        raw_event.mail.messageId AS message_id,
        lower(raw_event.eventType) AS event_class,
        if(file_uri LIKE 's3_://%/%', split_part(file_uri[7:], '/', 1), 'not-supported') AS bucket,
        regexp_replace(file_uri, '(?s)^s3.://[^/]*/', '') AS filename,
        CASE folder
            WHEN 'reject' THEN raw_event.reject
            WHEN 'send' THEN raw_event.send
            WHEN 'delivery' THEN raw_event.delivery
            WHEN 'bounce' THEN raw_event.bounce
            WHEN 'open' THEN raw_event.open
            WHEN 'click' THEN raw_event.click
            WHEN 'complaint' THEN raw_event.complaint
        END AS member,
        CASE WHEN json_type(try_cast(member AS JSON)) = 'OBJECT' THEN member END AS payload,
        coalesce(payload ->> 'timestamp', '') AS event_time,
        CASE
            WHEN regexp_full_match(event_time, iso || zone)
                THEN try_cast(event_time AS TIMESTAMPTZ)
            WHEN regexp_full_match(event_time, iso)
                THEN try_cast(event_time || 'Z' AS TIMESTAMPTZ)
        END AS completion_time,
        CASE
            WHEN regexp_full_match(raw_event.mail.timestamp, iso || zone)
                THEN try_cast(raw_event.mail.timestamp AS TIMESTAMPTZ)
            WHEN regexp_full_match(raw_event.mail.timestamp, iso)
                THEN try_cast(raw_event.mail.timestamp || 'Z' AS TIMESTAMPTZ)
        END AS handover
    FROM mail_records, time_format
),
lines AS (
    SELECT *, CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN line_text END AS event
    FROM mail_lines
)
