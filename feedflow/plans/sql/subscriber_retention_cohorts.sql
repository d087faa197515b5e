-- uses: states
WITH ages AS (
    SELECT bot_id, chat_id, CAST(min(sent_at) AS DATE) AS cohort_day,
           CAST(unnest(range(14)) AS INTEGER) AS age_days
    FROM signups ANTI JOIN subscribers USING (bot_id, chat_id)
    GROUP BY bot_id, chat_id
)
SELECT cohort_day, age_days, count(*) AS cohort_size, count(*) FILTER (active) AS retained,
       retained / cohort_size AS share
FROM ages JOIN states USING (bot_id, chat_id)
WHERE CAST(changed_at AS DATE) <= cohort_day + age_days
  AND coalesce(CAST(next_change AS DATE) > cohort_day + age_days, true)
  AND cohort_day + age_days <= (SELECT CAST(max(changed_at) AS DATE) FROM states)
GROUP BY cohort_day, age_days
