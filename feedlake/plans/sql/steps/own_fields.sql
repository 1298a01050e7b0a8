-- What each post says about itself.
-- uses: nodes
WITH parts AS (
    SELECT *, post -> '$.legacy' AS legacy, post -> '$.core.user_results.result' AS person,
        post -> '$.article.article_results.result' AS article,
        post ->> '$.note_tweet.note_tweet_results.result.text' AS note,
        regexp_replace(post ->> '$.legacy.created_at', '^[A-Za-z]+,? ', '') AS written,
        list_filter(post ->> '$.legacy.entities.media[*].media_url_https', lambda url: url IS NOT NULL) AS basic,
        list_filter(post ->> '$.legacy.extended_entities.media[*].media_url_https', lambda url: url IS NOT NULL)
            AS extended
    FROM nodes
), tiers AS (
    SELECT *, coalesce(nullif(person ->> '$.core.screen_name', ''), 'unknown') AS handle_1,
        coalesce(nullif(handle_1, 'unknown'), nullif(person ->> '$.legacy.screen_name', ''), 'unknown') AS handle_2,
        coalesce(json_type(article) <> 'NULL', false) AS is_article,
        array_to_string(list_transform(
            json_extract(article, '$.content_state.blocks[*]'), lambda block: coalesce(block ->> 'text', '')
        ), chr(10)) AS article_body
    FROM parts
)
SELECT doc_id, place, path, seq, id, tweet_source, is_article, article ->> 'title' AS title,
    coalesce(legacy ->> 'user_id_str', 'unknown') AS author_id,
    coalesce(nullif(handle_2, 'unknown'), nullif(person ->> 'screen_name', ''), 'unknown') AS author_handle,
    coalesce(
        CASE WHEN handle_2 = 'unknown' THEN nullif(person ->> 'name', '') END,
        CASE WHEN handle_1 = 'unknown' THEN nullif(person ->> '$.legacy.name', '') END,
        nullif(person ->> '$.core.name', ''), 'unknown') AS author_name,
    CASE
        WHEN regexp_matches(article_body, '[^\t-\r\x{85}\p{Z}]') THEN 'article_body'
        WHEN is_article THEN 'article_preview'
        WHEN note IS NOT NULL THEN 'note'
        ELSE 'plain'
    END AS text_kind,
    CASE text_kind
        WHEN 'article_body' THEN article_body
        WHEN 'article_preview' THEN concat(title, chr(10), article ->> 'preview_text')
        ELSE coalesce(note, legacy ->> 'full_text', '')
    END AS own_text,
    -- Given several patterns with offsets, strptime rolls impossible dates over; so they are first checked without.
    coalesce(CASE
        WHEN try_strptime(regexp_replace(written, ' [+-]\d{4}', ''), ['%b %d %H:%M:%S %Y', '%d %b %Y %H:%M:%S']) NOTNULL
        THEN epoch(try_strptime(written, ['%b %d %H:%M:%S %z %Y', '%d %b %Y %H:%M:%S %z']))
    END, 0)::BIGINT AS publish_timestamp,
    epoch_us(received_at) / 1e6 AS received_timestamp,
    basic || list_filter(
        extended, lambda url, n: NOT list_contains(basic, url) AND list_position(extended, url) = n) AS media,
    legacy ->> 'in_reply_to_status_id_str' AS reply_to_id,
    legacy ->> 'quoted_status_id_str' AS quote_tweet_id,
    list_filter([CASE WHEN is_article THEN 'article' END, CASE
        WHEN json_type(legacy, '$.retweeted_status_result') <> 'NULL'
            THEN CASE WHEN (legacy ->> '$.retweeted_status_result.result.__typename') = 'Tweet' THEN 'retweet' END
        WHEN (legacy ->> 'is_quote_status') = 'true' THEN 'quote'
        ELSE 'tweet'
    END], lambda tag: tag IS NOT NULL) AS tags,
    {
        views: post ->> '$.views.count',
        favorite_count: (legacy ->> 'favorite_count')::BIGINT,
        retweet_count: (legacy ->> 'retweet_count')::BIGINT,
        reply_count: (legacy ->> 'reply_count')::BIGINT,
        quote_count: (legacy ->> 'quote_count')::BIGINT,
        bookmark_count: (legacy ->> 'bookmark_count')::BIGINT,
        lang: legacy ->> 'lang'
    } AS engagement
FROM tiers
