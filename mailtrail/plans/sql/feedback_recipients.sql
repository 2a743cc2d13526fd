WITH lists AS (
    SELECT *, try_cast(event_recipients AS JSON) -> '$[*]' AS entries
    FROM mail_log
    WHERE event_class IN ('bounce', 'complaint')
)
SELECT
    message_id, event_class, event_type, event_subclass, completion_time,
    entry_no::INT AS entry_no,
    lower(trim(entry ->> 'emailAddress', ' ')) AS address,
    entry ->> 'action' AS action,
    entry ->> 'status' AS status,
    entry ->> 'diagnosticCode' AS diagnostic
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM lists
    WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN entries])
)
