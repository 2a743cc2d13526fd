SELECT DISTINCT
    message_id,
    entry.key AS tag,
    unnest(if(len(entry.value) > 0, entry.value, [NULL])) AS tag_value
FROM (SELECT message_id, unnest(map_entries(mail.tags)) AS entry FROM records)
WHERE message_id IS NOT NULL
