-- Adds the four-line summary to whatever the query has named `records`.
SELECT *, concat_ws(chr(10),
    format('[{}] @{} ({}) | {}', coalesce(id, 'None'), coalesce(author_handle, 'None'), coalesce(author_name, 'None'),
        coalesce(strftime(make_timestamp(nullif(publish_timestamp, 0) * 1000000), '%Y-%m-%d %H:%M:%S'), 'N/A')),
    concat(length(coalesce(text, '')), ' ', replace(text[:100], chr(10), ' '), if(length(text) > 100, '...', '')),
    format('Media: {} | Tags: {} | Source: {}',
        coalesce(len(media), 0), coalesce(array_to_string(tags, ', '), ''), coalesce(tweet_source, 'None')),
    format('ReplyTo: {} | Quote: {} | Retweet: {}',
        coalesce(reply_to_id, 'None'), coalesce(quote_tweet_id, 'None'), coalesce(retweet_tweet_id, 'None'))
) AS summary
FROM records
