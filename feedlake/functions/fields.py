"""Column expressions for the post record's fields. Each takes a *post*: a valid result cast by ``as_post``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, or_empty, record
from feedlake.functions.documents import cast_variant
from feedlake.functions.results import article, node_source
from feedlake.functions.text import UNKNOWN, has_content, null_if_empty, or_blank
from feedlake.functions.times import epoch_seconds, parse_feed_date
from feedlake.schemas import ENGAGEMENT_COUNTS, RESULT


def as_post(result: Column) -> Column:
    """Cast a result's own fields to ``schemas.RESULT``."""
    return cast_variant(result, RESULT)


def author_id(post: Column) -> Column:
    """Return the author's id, or ``unknown`` if it is missing."""
    return F.coalesce(post["legacy"]["user_id_str"], F.lit(UNKNOWN))


def author_names(post: Column) -> Column:
    """Extract ``struct(handle, name)`` from the three locations that the feed's schema has used over time.

    Locations are checked, newest first, until one has a handle. The name comes from the last checked location that
    has one, so the two cannot be coalesced independently.
    """
    user = post["core"]["user_results"]["result"]
    locations = F.array(
        user["core"],
        user["legacy"],
        record(screen_name=user["screen_name"], name=user["name"]),
    )

    def merge_names(acc: Column, location: Column) -> Column:
        handle = F.coalesce(null_if_empty(location["screen_name"]), acc["handle"])
        name = F.coalesce(null_if_empty(location["name"]), acc["name"])
        return F.when(
            acc["handle"] == UNKNOWN, record(handle=handle, name=name)
        ).otherwise(acc)

    return F.aggregate(
        locations, record(handle=F.lit(UNKNOWN), name=F.lit(UNKNOWN)), merge_names
    )


def _article_body(post: Column) -> Column:
    body = F.array_join(article(post)["content_state"]["blocks"]["text"], "\n", "")
    return let(body, lambda text: F.when(has_content(text), text))


def _note_text(post: Column) -> Column:
    return post["note_tweet"]["note_tweet_results"]["result"]["text"]


def own_text(post: Column) -> Column:
    """Return the post's own text, in order of preference: article body, article preview, long note or plain text."""
    post_article = article(post)
    preview = F.concat_ws(
        "\n", or_blank(post_article["title"]), or_blank(post_article["preview_text"])
    )
    return F.when(
        post_article.isNotNull(), F.coalesce(_article_body(post), preview)
    ).otherwise(F.coalesce(_note_text(post), post["legacy"]["full_text"], F.lit("")))


def text_kind(post: Column) -> Column:
    """Return the kind of text that ``own_text`` selects."""
    return (
        F.when(_article_body(post).isNotNull(), "article_body")
        .when(article(post).isNotNull(), "article_preview")
        .when(_note_text(post).isNotNull(), "note")
        .otherwise("plain")
    )


def publish_timestamp(post: Column) -> Column:
    """Return the publication time in epoch seconds, or 0 if it cannot be parsed."""
    return parse_feed_date(post["legacy"]["created_at"])


def media_urls(post: Column) -> Column:
    """Return the basic media URLs, including duplicates, followed by those found only in the extended list."""
    basic, extended = (
        or_empty(post["legacy"][name]["media"]["media_url_https"])
        for name in ("entities", "extended_entities")
    )
    return F.array_compact(F.concat(basic, F.array_except(extended, basic)))


def tags(node: Column, post: Column, is_tail: Column) -> Column:
    """Return the applicable tags in order: ``article``, the post's kind, ``conversation_tail``.

    A retweet of something that is not a post has no kind, and a reply is a plain ``tweet``.
    """
    legacy = post["legacy"]
    kind = (
        F.when(
            legacy["retweeted_status_result"].isNotNull(),
            F.when(node["retweets_post"], "retweet"),
        )
        .when(legacy["is_quote_status"], "quote")
        .otherwise("tweet")
    )
    return F.array_compact(
        F.array(
            F.when(article(post).isNotNull(), "article"),
            kind,
            F.when(is_tail, "conversation_tail"),
        )
    )


def engagement(post: Column) -> dict[str, Column]:
    """Return the view count, the five engagement counts and the language. Missing values stay null."""
    legacy = post["legacy"]
    return {
        "views": post["views"]["count"],
        **{name: legacy[name] for name in (*ENGAGEMENT_COUNTS, "lang")},
    }


def links(node: Column, post: Column) -> dict[str, Column]:
    """Return the ids of the replied-to and quoted posts, whether or not the payload includes those posts."""
    return {
        "reply_to_id": node["reply_to_id"],
        "quote_tweet_id": post["legacy"]["quoted_status_id_str"],
    }


def resolved_text(node: Column, post: Column) -> Column:
    """Return the text of a node's post. Retweets use the original's text because the feed truncates the copy."""
    return let(F.coalesce(as_post(node["original"]), post), own_text)


def post_record(
    node: Column, root_source: Column, received_at: Column, top_is_tail: Column
) -> Column:
    """Build the ``schemas.POST`` record for a node from ``results.expand_tree``."""
    path = node["path"]
    retweet_id = node["retweet_tweet_id"]

    def build_record(post: Column, names: Column) -> Column:
        return record(
            id=node["id"],
            text=resolved_text(node, post),
            author_id=author_id(post),
            author_handle=names["handle"],
            author_name=names["name"],
            publish_timestamp=publish_timestamp(post),
            received_timestamp=epoch_seconds(received_at),
            media=media_urls(post),
            **links(node, post),
            retweet_tweet_id=retweet_id,
            tags=tags(node, post, top_is_tail & (path == "")),
            tweet_source=node_source(path, root_source),
            metadata=record(**engagement(post), retweeted_status_id=retweet_id),
        )

    return let(
        as_post(node["result"]),
        lambda post: let(author_names(post), lambda names: build_record(post, names)),
    )
