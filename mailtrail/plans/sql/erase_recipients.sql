WITH stored AS (
    SELECT
        'log' AS origin, message_id, mail_to AS recipient, NULL AS region, event_class,
        completion_time, subject, event_recipients, event_data,
        list_concat(mail_to, [
            entry ->> '$'
            FOR entry IN list_concat(
                try_cast(event_recipients AS JSON) -> '$[*].emailAddress',
                payload -> '$.recipients[*]'
            )
            IF json_type(entry) = 'VARCHAR'
        ]) AS entries
    FROM log
    UNION ALL BY NAME
    SELECT 'request' AS origin, message_id, recipient, region, recipient AS entries
    FROM mail_requests
),
complainers AS (
    SELECT list(DISTINCT address) AS people FROM addressed WHERE event_class = 'complaint'
),
judged AS (
    SELECT
        stored.*,
        coalesce(list_has_any([lower(trim(entry, ' ')) FOR entry IN entries], people), false) AS names
    FROM stored, complainers
),
marked AS (
    SELECT *, if(message_id IS NULL, names, bool_or(names) OVER (PARTITION BY message_id)) AS erased
    FROM judged
)
SELECT
    origin,
    message_id,
    if(erased, NULL, recipient) AS recipient,
    region,
    event_class,
    completion_time,
    if(erased, NULL, subject) AS subject,
    if(erased AND origin = 'log', '[]', event_recipients) AS event_recipients,
    if(erased AND origin = 'log', '{}', event_data) AS event_data
FROM marked
