WITH sends AS (
    SELECT message_id, min(moment) AS sent_at
    FROM log
    WHERE event_class = 'send' AND message_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY message_id
)
SELECT
    sends.message_id,
    sent_at,
    coalesce(first(event_class ORDER BY moment, event_class), 'timeout') AS outcome,
    min(moment) AS outcome_at
FROM sends LEFT JOIN log
    ON sends.message_id = log.message_id AND event_class IN ('delivery', 'bounce')
    AND moment BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR
GROUP BY 1, 2
