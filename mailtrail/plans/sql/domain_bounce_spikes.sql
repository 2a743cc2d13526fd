WITH attempted AS (
    SELECT
        regexp_extract(address, '@([^@]+)$', 1) AS domain,
        (min(completion_time) AT TIME ZONE 'UTC')::DATE AS day,
        bool_or(event_class = 'bounce') AS failed
    FROM outcomes
    WHERE domain <> ''
    GROUP BY domain, message_id
),
daily AS (
    SELECT domain, day, count(*) AS attempts, count(*) FILTER (failed) AS bounced
    FROM attempted
    GROUP BY domain, day
),
compared AS (
    SELECT
        d.*,
        sum(e.attempts) AS earlier,
        d.bounced / d.attempts AS bounce_rate,
        sum(e.bounced) / earlier AS usual_rate,
        (d.bounced + sum(e.bounced)) / (d.attempts + earlier) AS pooled,
        count(*) OVER (PARTITION BY d.day) AS tests
    FROM daily d JOIN daily e ON e.domain = d.domain AND e.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY d.domain, d.day, d.attempts, d.bounced
)
SELECT
    domain, day, attempts, bounced, bounce_rate, usual_rate,
    exp(-list_sum([
        cell[1] * cell[2] * ln(cell[2] / cell[3])
        FOR cell IN [
            [attempts, bounce_rate, pooled], [attempts, 1 - bounce_rate, 1 - pooled],
            [earlier, usual_rate, pooled], [earlier, 1 - usual_rate, 1 - pooled]
        ]
        IF cell[2] > 0
    ])) AS chance
FROM compared
WHERE bounce_rate >= usual_rate + 0.1 AND chance * tests <= 0.05
