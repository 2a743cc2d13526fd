WITH subjects AS (
    SELECT
        account,
        subject,
        count(DISTINCT message_id) FILTER (event_class = 'delivery') AS delivered,
        count(DISTINCT message_id) FILTER (event_class = 'open') AS opened,
        count(DISTINCT message_id) FILTER (event_class = 'click') AS clicked
    FROM mail_log
    WHERE account IS NOT NULL AND subject IS NOT NULL
    GROUP BY account, subject
)
SELECT
    account,
    row_number() OVER (PARTITION BY account ORDER BY opened DESC, delivered, subject)::INT AS place,
    subject, delivered, opened, clicked,
    opened / delivered AS open_rate
FROM subjects
WHERE delivered > 0
QUALIFY place <= 5
