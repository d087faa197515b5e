-- uses: mentions
-- Each coin's mean hourly mentions before the latest day, beside its mentions in that day's hours.
WITH span AS (
    SELECT date_trunc('day', min(received_at)) AS first_day,
           date_trunc('day', max(received_at)) AS target
    FROM posts
), rates AS (
    SELECT symbol, count(*) / date_diff('hour', first_day, target) AS forecast,
           target + to_hours(unnest(range(24))) AS hour_start
    FROM mentions, span
    WHERE received_at < target
    GROUP BY symbol, first_day, target
)
SELECT rates.*, count(post_id) AS actual
FROM rates
LEFT JOIN mentions
    ON mentions.symbol = rates.symbol AND date_trunc('hour', received_at) = hour_start
GROUP BY ALL
