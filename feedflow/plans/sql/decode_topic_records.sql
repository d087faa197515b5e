-- uses: records
SELECT bot_id, topic, partition_no, record_offset,
       CASE WHEN record_value IS NULL THEN 'null_value' WHEN text IS NULL THEN 'invalid_utf8'
            ELSE 'ok' END AS status,
       text, CAST(octet_length(record_value) AS INTEGER) AS byte_count
FROM records
