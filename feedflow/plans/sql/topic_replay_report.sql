-- uses: records
SELECT bot_id, topic, CAST(sum(copies) AS BIGINT) AS messages, count(*) AS distinct_values,
       CAST(sum(copies - 1) AS BIGINT) AS replays, max(copies) AS most_copies,
       CAST(sum(copies - 1) * coalesce(chats, 0) AS BIGINT) AS wasted_sends
FROM (
    SELECT bot_id, topic, text, count(*) AS copies FROM records WHERE text IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT bot_id, count(DISTINCT chat_id) AS chats FROM subscribers GROUP BY bot_id)
    USING (bot_id)
GROUP BY bot_id, topic, chats
