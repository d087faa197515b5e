-- uses: latest_articles
-- For each article, the least id that it reaches through equal links or headlines.
WITH RECURSIVE marks AS (
    SELECT article_id,
           unnest(['link ' || nullif(regexp_extract(url, '^[^?#]*'), ''),
                   'headline '
                       || nullif(trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' '), '')])
               AS mark
    FROM latest_articles
), reached (article_id, origin_id) AS (
    SELECT article_id, article_id FROM latest_articles
    UNION
    SELECT other.article_id, origin_id
    FROM reached JOIN marks USING (article_id) JOIN marks AS other USING (mark)
    WHERE origin_id < other.article_id
)
SELECT article_id, min(origin_id) AS story_id FROM reached GROUP BY article_id
