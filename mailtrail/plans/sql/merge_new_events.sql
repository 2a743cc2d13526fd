SELECT
    record_id,
    message_id,
    CASE
        WHEN payload IS NULL OR message_id IS NULL THEN 'rejected'
        WHEN EXISTS (
            SELECT 1 FROM mail_log e
            WHERE e.message_id = r.message_id AND e.event_data = r.payload
                AND e.event_class IS NOT DISTINCT FROM r.event_class
        ) THEN 'known'
        WHEN record_id > min(record_id) OVER (PARTITION BY message_id, event_class, payload)
            THEN 'repeat'
        ELSE 'inserted'
    END AS action
FROM records r
