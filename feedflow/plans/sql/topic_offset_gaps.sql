-- uses: records
SELECT bot_id, topic, partition_no, record_offset + 1 AS first_missing,
       lead(record_offset) OVER offsets - 1 AS last_missing,
       lead(record_offset) OVER offsets - record_offset - 1 AS missing,
       record_time AS time_before, lead(record_time) OVER offsets AS time_after
FROM records
WINDOW offsets AS (PARTITION BY bot_id, topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
