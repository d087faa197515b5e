-- uses: records, states
SELECT records.bot_id, topic, partition_no, record_offset, count(chat_id) AS audience
FROM records
LEFT JOIN (FROM states WHERE active) AS members
    ON members.bot_id = records.bot_id
    AND coalesce(changed_at <= record_time, true) AND coalesce(next_change > record_time, true)
WHERE text IS NOT NULL
GROUP BY ALL
