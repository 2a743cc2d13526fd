WITH listed AS (
    SELECT
        *,
        if(file_uri LIKE 's3_://%/%', split_part(file_uri[7:], '/', 1), 'not-supported') AS bucket,
        regexp_replace(file_uri, '(?s)^s3.://[^/]*/', '') AS filename
    FROM mail_files
)
SELECT
    file_uri, bucket, filename, size_bytes,
    count(etl_time) AS records,
    count(DISTINCT etl_time) AS loads,
    CASE
        WHEN file_uri IS NULL THEN 'unlisted'
        WHEN loads > 1 THEN 'reloaded'
        WHEN loads = 1 THEN 'loaded'
        WHEN size_bytes = 0 THEN 'empty'
        ELSE 'pending'
    END AS status
FROM listed FULL JOIN mail_log USING (bucket, filename)
GROUP BY 1, 2, 3, 4
