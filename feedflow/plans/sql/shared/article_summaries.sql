-- uses: latest_articles
-- The message of each article.
SELECT article_id,
       concat('{', '"timestamp":"' || strftime(published_at, '%Y-%m-%dT%H:%M:%SZ') || '",',
              '"summary":',
              to_json(concat_ws(' — ', strftime(published_at, '%Y-%m-%d'),
                                title || coalesce(' (' || symbols[1] || ')', ''))),
              '}') AS value
FROM latest_articles
