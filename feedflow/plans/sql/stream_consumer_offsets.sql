-- uses: records
SELECT bot_id, topic, partition_no, count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (NOT is_skipped) AS consumed,
       CAST(coalesce(sum(octet_length(record_value)) FILTER (NOT is_skipped), 0) AS BIGINT)
           AS consumed_bytes,
       min(record_offset) FILTER (NOT is_skipped) AS first_offset,
       max(record_offset) FILTER (NOT is_skipped) AS last_offset
FROM (
    SELECT *, coalesce(record_offset <= max(record_offset) FILTER (
        record_time < (SELECT min(record_time) FROM records) + INTERVAL 24 HOURS
    ) OVER (PARTITION BY bot_id, topic, partition_no), false) AS is_skipped
    FROM records
)
GROUP BY bot_id, topic, partition_no
