SELECT
    account,
    address,
    first(event_class ORDER BY completion_time, event_class DESC) AS reason,
    min(completion_time) AS first_time,
    max(completion_time) AS last_time,
    bool_or(event_class = 'complaint') AS complained
FROM blocking
GROUP BY account, address
