SELECT
    message_id, event_class, event_data, etl_time, bucket, filename,
    if(message_id IS NULL, 1, count(*) OVER copies) AS copies
FROM mail_log
WINDOW copies AS (PARTITION BY message_id, event_class, event_data)
QUALIFY message_id IS NULL OR row_number() OVER (copies ORDER BY etl_time, bucket, filename) = 1
