-- uses: states
-- The members seven days before the last failure, and whether they were removed since.
WITH cut AS (SELECT max(failed_at) - INTERVAL 7 DAY AS cutoff FROM send_failures)
SELECT bot_id, chat_id,
       (bot_id, chat_id) IN (SELECT (bot_id, chat_id) FROM removals, cut WHERE failed_at > cutoff)
           AS lost
FROM states, cut
WHERE active AND coalesce(changed_at <= cutoff, true) AND coalesce(next_change > cutoff, true)
