WITH RECURSIVE mails AS (
    SELECT DISTINCT mail.commonHeaders.messageId AS header_id FROM records WHERE header_id IS NOT NULL
),
claims AS (
    SELECT header_id, trim(h.value, ' ') AS claim
    FROM (SELECT mail.commonHeaders.messageId AS header_id, unnest(mail.headers) AS h FROM records)
    WHERE lower(trim(h.name, ' ')) = 'in-reply-to'
),
parents AS (
    SELECT header_id, min(claim) AS parent_id
    FROM claims
    WHERE claim <> header_id AND claim IN (SELECT header_id FROM mails)
    GROUP BY header_id
),
threads AS (
    SELECT header_id, header_id AS root_id, 0 AS depth
    FROM mails ANTI JOIN parents USING (header_id)
    UNION ALL
    SELECT parents.header_id, root_id, depth + 1
    FROM threads JOIN parents ON parents.parent_id = threads.header_id
)
SELECT header_id, parent_id, root_id, depth, thread_size
FROM mails
LEFT JOIN parents USING (header_id)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads
) USING (header_id)
