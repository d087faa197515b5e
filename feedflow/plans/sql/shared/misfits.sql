-- uses: payload_values
-- The responses with a declared field of another type.
SELECT DISTINCT response_id
FROM payload_values
JOIN (
    VALUES
        ('calendar', 'object', ['.body[]', '.body[].title', '.body[].coins[]']),
        ('calendar', 'array', ['.body', '.body[].coins']),
        ('calendar', 'bigint', ['.page', '.body[].id', '.body[].votes']),
        ('calendar', 'string', ['.source', '.body[].date_event', '.body[].title.en',
                                '.body[].title.es', '.body[].coins[].name',
                                '.body[].coins[].symbol', '.body[].category',
                                '.body[].created_date', '.body[].source']),
        ('news', 'object', ['.articles[]']),
        ('news', 'array', ['.articles', '.articles[].symbols']),
        ('news', 'bigint', ['.articles[].id', '.articles[].published_on']),
        ('news', 'string', ['.source', '.articles[].title', '.articles[].text', '.articles[].lang',
                            '.articles[].url', '.articles[].publisher', '.articles[].symbols[]',
                            '.articles[].sentiment'])
) AS declared (api_name, declared_type, paths) USING (api_name)
WHERE list_contains(paths, path[2:]) AND value_type NOT IN (declared_type, 'null')
