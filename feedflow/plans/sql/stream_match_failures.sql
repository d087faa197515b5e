-- uses: records
SELECT DISTINCT f.bot_id, f.topic, f.partition_no, f.record_offset, chat_id, failed_at,
       record_time IS NOT NULL AS matched, record_time,
       CAST(octet_length(record_value) AS INTEGER) AS byte_count
FROM send_failures AS f
LEFT JOIN records AS r
    ON r.bot_id = f.bot_id AND r.topic = f.topic AND r.partition_no = f.partition_no
    AND r.record_offset = f.record_offset
    AND failed_at BETWEEN record_time AND record_time + INTERVAL 10 MINUTE
