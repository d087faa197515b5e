-- uses: states
WITH daily AS (
    SELECT bot_id, CAST(changed_at AS DATE) AS day,
           count(*) FILTER (active) AS joined, count(*) FILTER (was_active) AS lost
    FROM states
    WHERE changed_at IS NOT NULL AND active != was_active
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*)
        FROM states
        WHERE states.bot_id = daily.bot_id AND active
          AND coalesce(CAST(changed_at AS DATE) <= day, true)
          AND coalesce(CAST(next_change AS DATE) > day, true)) AS members
FROM daily
