"""Post-level reports. Each catalogue row is one sighting (snapshot) of a post, and a post can have many."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.functions.records import catalogue_fields, first_stored, last_stored
from feedlake.functions.text import null_if_unknown, null_if_empty, or_blank
from feedlake.functions.times import epoch_day, micros_between
from feedlake.operators.sequences import Ordering, with_previous
from feedlake.operators.skew import lookup_join, small_lookup_join
from feedlake.sources.scratch import materialize_with_metrics
from feedlake.sources.skipping import collect_pushdown_ids, build_pushdown_filter


def latest_posts(
    catalogue: DataFrame, *fields: str, **aggregations: Column
) -> DataFrame:
    """Return one row per ``tweet_id``: ``fields`` from its latest sighting and ``aggregations`` over all sightings."""
    agg_exprs = (value.alias(name) for name, value in aggregations.items())
    latest = last_stored(F.struct(*catalogue_fields(*fields))).alias("latest")
    return (
        catalogue.groupBy("tweet_id")
        .agg(latest, *agg_exprs)
        .select("tweet_id", "latest.*", *aggregations)
    )


def shared_post_id() -> Column:
    """Return the retweeted or quoted id. Retweets inherit the original's quote link, so the retweet link has priority."""
    return F.coalesce(
        null_if_empty(F.col("retweet_tweet_id")), null_if_empty(F.col("quote_tweet_id"))
    )


def distinct_posts(catalogue: DataFrame) -> DataFrame:
    """Return the latest state of each post, with its sighting count and first-seen and last-seen timestamps."""
    return latest_posts(
        catalogue,
        *("row_id", "text", "author_id", "tweet_source", "favorite_count"),
        sightings=F.count("*"),
        first_seen_at=F.min("created_at"),
        last_seen_at=F.max("created_at"),
    )


def sightings_of(
    catalogue: DataFrame, target_posts: DataFrame, *fields: str
) -> DataFrame:
    """Return ``row_id``, ``tweet_id`` and ``fields`` for every sighting whose ``tweet_id`` is in ``target_posts``.

    Small id sets use predicate pushdown so the scan skips most of a stored catalogue; larger sets use a semi join.
    """
    sightings = catalogue.select(catalogue_fields("row_id", "tweet_id", *fields))
    target_ids = target_posts.select("tweet_id").distinct()
    if (pushdown_ids := collect_pushdown_ids(target_posts, "tweet_id")) is not None:
        return sightings.filter(build_pushdown_filter("tweet_id", pushdown_ids))
    return small_lookup_join(
        sightings, target_ids, ["tweet_id"], "row_id", "left_semi"
    ).select(sightings.columns)


def article_completion(catalogue: DataFrame) -> DataFrame:
    """Return each article's longest text, and whether and when a detail response completed the timeline preview."""
    text = or_blank(F.col("tweet_data.text"))
    is_detail = F.col("tweet_data.tweet_source").eqNullSafe("detail")
    return (
        catalogue.filter(F.array_contains("tweet_data.tags", "article"))
        .groupBy("tweet_id")
        .agg(
            F.max_by(
                record(best_row_id=F.col("id"), text=text),
                F.struct(F.length(text), "id"),
            ).alias("best"),
            F.bool_or(is_detail).alias("is_detailed"),
            F.min("created_at").alias("first_seen_at"),
            F.min(F.when(is_detail, F.col("created_at"))).alias("first_detail_at"),
        )
        .select("tweet_id", "best.*", "is_detailed", "first_seen_at", "first_detail_at")
    )


def view_count(views: Column) -> Column:
    """Cast the feed's view count string to long, returning null unless it consists of 1 to 18 digits."""
    return F.when(views.rlike(r"\A[0-9]{1,18}\z"), views.try_cast("long"))


def engagement_deltas(catalogue: DataFrame) -> DataFrame:
    """Compute the elapsed time and the change in likes and views between consecutive sightings of each post."""
    sightings = catalogue.select(
        catalogue_fields("row_id", "tweet_id", "created_at", "favorite_count", "views")
    )
    sightings = sightings.dropna(subset=["created_at", "favorite_count"]).withColumn(
        "views", view_count(F.col("views"))
    )
    ordering = Ordering.by_time(["tweet_id"], "created_at", "row_id")
    return (
        with_previous(sightings, ordering, "created_at", "favorite_count", "views")
        .filter(F.col("previous").isNotNull())
        .select(
            "row_id",
            "tweet_id",
            micros_between("previous.created_at", "created_at").alias("elapsed_us"),
            (F.col("favorite_count") - F.col("previous.favorite_count")).alias(
                "like_change"
            ),
            (F.col("views") - F.col("previous.views")).alias("view_change"),
        )
    )


def top_shared_posts(catalogue: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most retweeted and quoted posts per day, by the publication date of the shares."""
    posts = latest_posts(
        catalogue, "publish_timestamp", "retweet_tweet_id", "quote_tweet_id"
    )
    is_retweet = null_if_empty(F.col("retweet_tweet_id")).isNotNull()
    shares = (
        posts.filter((F.col("publish_timestamp") > 0) & shared_post_id().isNotNull())
        .groupBy(
            epoch_day(F.col("publish_timestamp")).alias("day"),
            shared_post_id().alias("target_id"),
        )
        .agg(
            F.count_if(is_retweet).alias("retweets"),
            F.count_if(~is_retweet).alias("quotes"),
        )
    )
    rank_window = Window.partitionBy("day").orderBy(
        (F.col("retweets") + F.col("quotes")).desc(), "target_id"
    )
    ranked = shares.select(
        "day",
        F.row_number().over(rank_window).alias("place"),
        "target_id",
        "retweets",
        "quotes",
    )
    return ranked.filter(F.col("place") <= top_n)


def posts_with_context(catalogue: DataFrame) -> DataFrame:
    """Enrich each reply or quote with the author and text of the referenced post, or nulls if it is not stored."""
    posts, metrics = materialize_with_metrics(
        latest_posts(catalogue, "text", "author_id", "reply_to_id", "quote_tweet_id")
    )
    prefixes = {"reply_to_id": "parent", "quote_tweet_id": "quoted"}
    enriched = posts.select(
        "tweet_id",
        "text",
        *(null_if_empty(F.col(join_key)).alias(join_key) for join_key in prefixes),
    )
    enriched = enriched.dropna(how="all", subset=list(prefixes))
    columns = ["tweet_id", "text"]
    for join_key, prefix in prefixes.items():
        context = posts.select("tweet_id", "author_id", "text").toDF(
            join_key, f"{prefix}_author_id", f"{prefix}_text"
        )
        enriched = lookup_join(
            enriched, context, [join_key], "tweet_id", "left", metrics["rows"]
        )
        columns += context.columns
    return enriched.select(columns)


def media_manifest(catalogue: DataFrame) -> DataFrame:
    """Return one row per media URL with its distinct post and author counts and its first occurrence."""
    media_refs = catalogue.select(
        F.explode("tweet_data.media").alias("url"),
        null_if_unknown(F.col("tweet_data.author_id")).alias("author_id"),
        "tweet_id",
        "created_at",
        "id",
    )
    per_post = (
        media_refs.filter(F.col("url") != "")
        .groupBy("url", "tweet_id", "author_id")
        .agg(first_stored(F.struct("created_at", "id")).alias("first"))
        .select("url", "tweet_id", "author_id", "first.*")
    )
    first_occurrence = first_stored(
        record(first_tweet_id=F.col("tweet_id"), first_seen_at=F.col("created_at"))
    )
    return (
        per_post.groupBy("url")
        .agg(
            F.count_distinct("tweet_id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            first_occurrence.alias("first"),
        )
        .select("url", "posts", "authors", "first.*")
    )
