SELECT
    record_id,
    message_id,
    nullif(trim([h.value FOR h IN mail.headers
                 IF lower(trim(h.name, ' ')) = 'x-send-id'][1], ' '), '') AS send_id,
    nullif(trim([h.value FOR h IN mail.headers
                 IF lower(trim(h.name, ' ')) = 'list-unsubscribe'][1], ' '), '') AS unsubscribe,
    coalesce(len(mail.headers), 0)::INT AS header_count,
    mail.headersTruncated AS truncated
FROM records
