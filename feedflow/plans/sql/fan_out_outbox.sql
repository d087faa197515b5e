-- uses: records
SELECT bot_id, topic, partition_no, record_offset, chat_id,
       row_number() OVER (
           PARTITION BY bot_id, chat_id ORDER BY record_time, topic, partition_no, record_offset)
           AS send_order
FROM records JOIN (SELECT DISTINCT * FROM subscribers) USING (bot_id)
WHERE text IS NOT NULL
