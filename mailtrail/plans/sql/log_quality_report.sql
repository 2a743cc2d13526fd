SELECT
    event_class,
    count(*) AS events,
    count(*) FILTER (message_id IS NULL) AS no_message_id,
    count(*) FILTER (coalesce(len(addresses), 0) = 0) AS no_recipient,
    count(*) FILTER (handover IS NULL) AS bad_mail_time,
    count(*) FILTER (event_time <> '' AND completion_time IS NULL) AS bad_event_time,
    count(*) FILTER (completion_time < handover) AS before_handover,
    count(*) FILTER (payload IS NULL) AS bad_payload
FROM log
GROUP BY event_class
