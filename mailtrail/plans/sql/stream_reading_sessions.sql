WITH marked AS (
    SELECT
        address, event_class, completion_time,
        completion_time > lag(completion_time) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM addressed
    WHERE event_class IN ('open', 'click') AND completion_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY address ORDER BY completion_time)
),
numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER timeline AS pauses
    FROM marked
    WINDOW timeline AS (PARTITION BY address ORDER BY completion_time)
)
SELECT
    address,
    min(completion_time) AS session_start,
    max(completion_time) AS session_end,
    count(*) FILTER (event_class = 'open') AS open_rows,
    count(*) FILTER (event_class = 'click') AS click_rows
FROM numbered
GROUP BY address, pauses
