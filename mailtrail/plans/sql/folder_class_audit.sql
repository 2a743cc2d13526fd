SELECT
    folder,
    event_class,
    count(*) AS records,
    count(payload) AS usable,
    coalesce(event_class = folder, false) AS agrees
FROM records
GROUP BY folder, event_class
