"""Topic detection for the collected posts.

Posts are too short to estimate a topic mixture for each one, but word co-occurrence across the corpus is a clear
signal. A topic is a community in the graph of words that co-occur far more often than expected by chance. This needs
no stop-word lists, vocabulary limit or predefined number of topics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.analytics.posts import latest_posts
from feedlake.functions.arrays import record
from feedlake.functions.text import or_blank
from feedlake.operators.communities import find_communities
from feedlake.operators.skew import lookup_join
from feedlake.sources.scratch import materialize, materialize_with_metrics

# Fallback topic for posts that contain no topic words.
GENERAL_TOPIC = "(general)"

# Words co-occur if they are at most COOCCURRENCE_WINDOW positions apart. A pair becomes an edge if its lift is at least
# MIN_LIFT and its t-score is at least MIN_T_SCORE.
COOCCURRENCE_WINDOW = 4
MIN_LIFT = 3.0
MIN_T_SCORE = 1.6

# Smaller word communities are fixed phrases, not topics.
MIN_TOPIC_WORDS = 4

_NON_PROSE_PATTERN = r"https?://\S+|@\w+|&\w+;"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]+"


def extract_words(text: Column) -> Column:
    """Extract distinct lowercase words in order of appearance, excluding links, mentions and HTML entities."""
    cleaned_text = F.lower(F.regexp_replace(or_blank(text), _NON_PROSE_PATTERN, " "))
    return F.array_distinct(F.regexp_extract_all(cleaned_text, F.lit(_WORD_PATTERN), 0))


def build_cooccurrence_graph(posts: DataFrame) -> DataFrame:
    """Build ``(a, b, weight)`` edges between words that co-occur significantly often.

    Texts are deduplicated so that retweets do not inflate the counts. Expected counts are computed per language;
    otherwise the most frequent words of a rare language would look like a topic.
    """
    words = F.col("words")
    contexts = F.transform(
        words,
        lambda word, index: record(
            word=word, next=F.slice(words, index + 2, COOCCURRENCE_WINDOW)
        ),
    )
    texts = posts.select("lang", words).distinct()
    cooccurrences = texts.select("lang", F.inline(contexts)).withColumn(
        "next", F.explode("next")
    )
    pairs, counts = materialize_with_metrics(
        cooccurrences.groupBy(
            "lang",
            F.least("word", "next").alias("a"),
            F.greatest("word", "next").alias("b"),
        ).count()
    )
    word_totals = (
        pairs.withColumn("word", F.explode(F.array("a", "b")))
        .groupBy("lang", "word")
        .sum("count")
    )
    lang_totals = pairs.groupBy("lang").agg((2 * F.sum("count")).alias("all_uses"))
    frequent_pairs = pairs.filter(F.col("count") >= MIN_T_SCORE**2)
    for join_keys, salt_col, dimension in (
        (["lang", "a"], "b", word_totals.toDF("lang", "a", "a_uses")),
        (["lang", "b"], "a", word_totals.toDF("lang", "b", "b_uses")),
        (["lang"], "b", lang_totals),
    ):
        frequent_pairs = lookup_join(
            frequent_pairs, dimension, join_keys, salt_col, fact_rows=counts["rows"]
        )
    observed = F.col("count")
    expected = F.col("a_uses") / F.col("all_uses") * F.col("b_uses")
    is_significant = (observed >= MIN_LIFT * expected) & (
        observed - expected >= MIN_T_SCORE * F.sqrt(observed)
    )
    return frequent_pairs.filter(is_significant).select(
        "a", "b", observed.alias("weight")
    )


def _find_topic_words(edges: DataFrame) -> DataFrame:
    """Return ``(word, topic, strength)`` rows, where strength is the sum of the word's edge weights."""
    edges_by_word = edges.select(
        F.explode(F.array("a", "b")).alias("word"), "weight"
    ).groupBy("word")
    words = (
        find_communities(edges)
        .toDF("word", "topic")
        .join(edges_by_word.agg(F.sum("weight").alias("strength")), "word")
    )
    valid_topics = (
        words.groupBy("topic")
        .count()
        .filter(F.col("count") >= MIN_TOPIC_WORDS)
        .select("topic")
    )
    return lookup_join(words, valid_topics, ["topic"], "word")


def assign_topics(catalogue: DataFrame, num_top_words: int = 10) -> DataFrame:
    """Assign each post the ``topic`` with the most matching words, and list that topic's top words in ``typical_words``.

    A topic is named after its top word by strength. ``topic_words`` counts the post's words that belong to the topic.
    """
    latest = latest_posts(catalogue, "text", "lang")
    posts, counts = materialize_with_metrics(
        latest.select(
            "tweet_id",
            or_blank(F.col("lang")).alias("lang"),
            extract_words(F.col("text")).alias("words"),
        ),
        words=F.sum(F.size("words")),
    )
    vocabulary = materialize(
        _find_topic_words(materialize(build_cooccurrence_graph(posts)))
    )

    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("strength"), "word")
    )
    top_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    topic_names = (
        vocabulary.withColumn("place", rank)
        .filter(F.col("place") <= num_top_words)
        .groupBy("topic")
        .agg(
            top_words[0].alias("name"),
            F.array_join(top_words, " ").alias("typical_words"),
        )
    )
    post_words = posts.select("tweet_id", F.explode("words").alias("word"))
    dominant_topics = (
        lookup_join(
            post_words, vocabulary, ["word"], "tweet_id", fact_rows=counts["words"]
        )
        .groupBy("tweet_id", "topic")
        .agg(F.count("*").alias("hits"), F.sum("strength").alias("strength"))
        .groupBy("tweet_id")
        .agg(
            F.max_by("topic", F.struct("hits", "strength", "topic")).alias("topic"),
            F.max("hits").alias("hits"),
        )
    )
    labels = lookup_join(
        dominant_topics, topic_names, ["topic"], "tweet_id", fact_rows=counts["rows"]
    )
    return posts.join(labels, "tweet_id", "left").select(
        "tweet_id",
        F.coalesce("name", F.lit(GENERAL_TOPIC)).alias("topic"),
        F.coalesce("hits", F.lit(0)).alias("topic_words"),
        or_blank(F.col("typical_words")).alias("typical_words"),
    )
