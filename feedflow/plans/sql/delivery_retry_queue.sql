-- uses: records, states
WITH missed AS (
    SELECT bot_id, topic, partition_no, record_offset, chat_id,
           count(DISTINCT failed_at) AS attempts, max(failed_at) AS last_failed_at
    FROM send_failures
    ANTI JOIN removals USING (bot_id, topic, partition_no, record_offset, chat_id)
    GROUP BY ALL
)
SELECT missed.*,
       CAST(row_number() OVER (
           PARTITION BY bot_id, chat_id ORDER BY record_time, topic, partition_no, record_offset)
           AS INTEGER) AS retry_order,
       text
FROM missed
JOIN records USING (bot_id, topic, partition_no, record_offset)
JOIN states USING (bot_id, chat_id)
WHERE text IS NOT NULL AND active AND next_change IS NULL
