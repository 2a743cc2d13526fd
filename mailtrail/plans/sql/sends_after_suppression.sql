SELECT account, address, message_id, blocked_at, min(moment) AS sent_at
FROM addressed
JOIN (
    SELECT account, address, min(completion_time) AS blocked_at FROM blocking GROUP BY ALL
) USING (account, address)
WHERE event_class = 'send' AND message_id IS NOT NULL AND moment > blocked_at
GROUP BY ALL
