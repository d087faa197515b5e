SELECT bot_id, CAST(failed_at AS DATE) AS day,
       CASE WHEN contains(error_text, 'bot was blocked') THEN 'blocked'
            WHEN contains(error_text, 'chat not found') THEN 'not_found'
            WHEN error_text IS NULL THEN 'unknown' ELSE 'other' END AS cause,
       count(*) AS failures, count(DISTINCT chat_id) AS chats,
       count(DISTINCT (topic, partition_no, record_offset)) AS messages,
       cause IN ('blocked', 'not_found') AS permanent
FROM (SELECT DISTINCT * FROM send_failures)
GROUP BY bot_id, day, cause
