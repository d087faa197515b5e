-- Each topic record once. text is null unless its value is well-formed UTF-8.
SELECT *, TRY(decode(record_value)) AS text
FROM (SELECT DISTINCT * EXCLUDE (record_key) FROM topic_records)
