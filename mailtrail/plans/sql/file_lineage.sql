SELECT
    file_uri, bucket, filename,
    count(*) AS records,
    count(DISTINCT message_id) AS messages,
    min(handover) AS first_mail_time,
    max(handover) AS last_mail_time
FROM records
GROUP BY file_uri, bucket, filename
