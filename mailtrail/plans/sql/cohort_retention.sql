WITH weekly AS (
    SELECT address, event_class, date_trunc('week', completion_time AT TIME ZONE 'UTC')::DATE AS week
    FROM addressed
    WHERE completion_time IS NOT NULL
),
cohorts AS (
    SELECT address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weekly
    WHERE event_class = 'delivery'
    GROUP BY address
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INT AS week_no,
    cohort_size,
    count(DISTINCT address) AS active,
    active / cohort_size AS retention
FROM weekly JOIN cohorts USING (address)
WHERE event_class IN ('open', 'click') AND week >= cohort_week
GROUP BY 1, 2, 3
