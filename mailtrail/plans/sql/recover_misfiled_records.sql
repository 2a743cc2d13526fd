WITH refiled AS (
    SELECT
        record_id, folder, event_class, message_id,
        CASE event_class
            WHEN 'reject' THEN raw_event.reject
            WHEN 'send' THEN raw_event.send
            WHEN 'delivery' THEN raw_event.delivery
            WHEN 'bounce' THEN raw_event.bounce
            WHEN 'open' THEN raw_event.open
            WHEN 'click' THEN raw_event.click
            WHEN 'complaint' THEN raw_event.complaint
        END AS claimed,
        CASE WHEN json_type(try_cast(claimed AS JSON)) = 'OBJECT' THEN claimed END AS event_data,
        event_data ->> 'timestamp' AS stated
    FROM records
    WHERE payload IS NULL
)
SELECT
    record_id, folder, event_class, message_id, event_data,
    CASE
        WHEN regexp_full_match(stated, iso || zone)
            THEN try_cast(stated AS TIMESTAMPTZ)
        WHEN regexp_full_match(stated, iso)
            THEN try_cast(stated || 'Z' AS TIMESTAMPTZ)
    END AS completion_time
FROM refiled, time_format
WHERE event_data IS NOT NULL
