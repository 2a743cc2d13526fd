SELECT DISTINCT message_id, event_class, payload AS event_data, completion_time
FROM records
WHERE payload IS NOT NULL AND message_id IS NOT NULL
