WITH listed AS (
    SELECT message_id, lower(trim(unnest(mail.destination), ' ')) AS address, 'envelope' AS place
    FROM records
    UNION ALL
    SELECT message_id, lower(trim(unnest(mail.commonHeaders."to"), ' ')), 'header' FROM records
)
SELECT
    message_id,
    address,
    if(contains(address, '@'), split_part(address, '@', -1), NULL) AS domain,
    bool_or(place = 'envelope') AS in_envelope,
    bool_or(place = 'header') AS in_header
FROM listed
WHERE message_id IS NOT NULL AND address <> ''
GROUP BY message_id, address
