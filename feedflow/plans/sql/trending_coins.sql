-- uses: mentions
WITH hourly AS (
    SELECT symbol, date_trunc('hour', received_at) AS hour_start, count(*) AS mentions
    FROM mentions
    GROUP BY ALL
), scored AS (
    SELECT *,
           (SELECT CAST(coalesce(sum(earlier.mentions), 0) AS BIGINT)
            FROM hourly AS earlier
            WHERE earlier.symbol = hourly.symbol AND earlier.hour_start < hourly.hour_start
              AND earlier.hour_start >= hourly.hour_start - INTERVAL 24 HOUR) AS prior_mentions
    FROM hourly
    WHERE mentions >= 2
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, mentions DESC, symbol)
            AS INTEGER) AS position,
       symbol, mentions, prior_mentions, score
FROM (SELECT *, 24 * mentions / (prior_mentions + 24) AS score FROM scored)
QUALIFY position <= 10
