-- uses: file_elements
-- The ids in each bot's newest file, up to the first element that is no id.
SELECT DISTINCT bot_id, chat_id, file_id
FROM file_elements
WHERE (first_bad IS NULL OR position < first_bad)
  AND file_id IN (
      SELECT last(file_id ORDER BY saved_at, file_id) FROM subscriber_files GROUP BY bot_id)
