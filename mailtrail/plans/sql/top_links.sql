WITH links AS (
    SELECT
        account,
        regexp_extract(payload ->> 'link', '^[^?#]*') AS link,
        count(DISTINCT message_id) AS messages,
        count(*) AS click_rows
    FROM log
    WHERE event_class = 'click' AND account IS NOT NULL AND message_id IS NOT NULL
        AND json_type(payload, '$.link') = 'VARCHAR'
    GROUP BY ALL
)
SELECT
    account,
    row_number() OVER (
        PARTITION BY account ORDER BY messages DESC, click_rows DESC, link
    )::INT AS place,
    link, messages, click_rows
FROM links
WHERE link <> ''
QUALIFY place <= 5
