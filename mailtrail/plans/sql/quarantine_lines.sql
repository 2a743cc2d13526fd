SELECT
    line_id, folder, file_uri, line_text,
    CASE
        WHEN folder NOT IN ('send', 'reject', 'delivery', 'bounce', 'open', 'click', 'complaint')
            THEN 'unknown_folder'
        WHEN event IS NULL THEN 'malformed'
        WHEN (event ->> folder) IS NULL THEN 'no_payload'
        WHEN json_type(event -> folder) <> 'OBJECT' THEN 'bad_payload'
    END AS reason
FROM lines
WHERE regexp_matches(line_text, '[^ \t\r\n]') AND reason IS NOT NULL
