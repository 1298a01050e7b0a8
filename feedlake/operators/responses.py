"""Parsing stages shared by timeline pages and detail responses.

Each ``parse_*`` stage adds the columns of ``functions.responses`` up to the one it is named for. None needs a shuffle,
so all work on streams too. Duplicate deliveries are dropped afterwards by ``once``, which therefore shuffles only the
columns a job selects and never the bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import responses as columns
from feedlake.functions.arrays import record
from feedlake.functions.documents import readable
from feedlake.functions.records import envelope_columns
from feedlake.functions.responses import DETAIL, POSITION_FIELDS, TIMELINE

ITEM_KEY = ["response_id", *POSITION_FIELDS]


def filter_by_kind(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return the responses of the given kinds."""
    return responses.filter(F.col("kind").isin(*kinds))


def once(responses: DataFrame, *cols: str | Column) -> DataFrame:
    """Select ``response_id`` and the given columns, deduplicated by ``response_id``."""
    return responses.select("response_id", *cols).dropDuplicates(["response_id"])


def parse_entries(responses: DataFrame, *kinds: str) -> DataFrame:
    """Filter responses to the given kinds and add their parsed ``entries``."""
    documents = filter_by_kind(responses, *kinds).withColumn(
        "document", columns.document(*kinds)
    )
    return documents.withColumns(
        {"json": F.col("document.json"), "entries": F.col("document.value")}
    ).drop("document")


def parse_items(responses: DataFrame, *kinds: str) -> DataFrame:
    """Apply ``parse_entries`` and add ``items``: raw results with their status."""
    return parse_entries(responses, *kinds).withColumn("items", columns.items())


def parse_nodes(
    responses: DataFrame, *kinds: str, is_wanted: Column | None = None
) -> DataFrame:
    """Apply ``parse_items`` and add ``nodes``: all usable posts, with only their ids and links.

    If ``is_wanted`` is given, responses that do not match it get null in ``nodes`` and in every column derived from it.
    """
    nodes = columns.nodes() if is_wanted is None else F.when(is_wanted, columns.nodes())
    return parse_items(responses, *kinds).withColumn("nodes", nodes)


def parse_posts(responses: DataFrame, *kinds: str) -> DataFrame:
    """Apply ``parse_nodes`` and add ``posts``: the full records."""
    return parse_nodes(responses, *kinds).withColumn("posts", columns.posts())


def with_threads(parsed: DataFrame, full_records: bool = True) -> DataFrame:
    """Add ``posts``, the ``focal`` post and the posts ``kept`` for the catalogue. The input must have ``nodes``."""
    with_posts = parsed.withColumn(
        "posts", columns.posts() if full_records else columns.post_author_ids()
    )
    return with_posts.withColumn("focal", columns.focal_post()).withColumn(
        "kept", columns.filter_thread_posts()
    )


def parse_threads(
    responses: DataFrame, *kinds: str, full_records: bool = True
) -> DataFrame:
    """Apply ``parse_nodes`` followed by ``with_threads``."""
    return with_threads(parse_nodes(responses, *kinds), full_records)


def explode_items(
    responses: DataFrame, kind: str, condition: Column | None = None
) -> DataFrame:
    """Return one row per item of each distinct response, optionally filtered by ``condition``.

    Only the columns used downstream are shuffled. This uses an outer explode because an inner one adds a filter on the
    array's size, which causes a second parse.
    """
    exploded = parse_items(responses, kind).select(
        "response_id", "received_at", F.inline_outer("items")
    )
    return exploded.filter(
        F.col("member_no").isNotNull() if condition is None else condition
    ).dropDuplicates(ITEM_KEY)


def get_emission_order(responses: DataFrame) -> DataFrame:
    """Map each post's ``seq`` to its item's position in the response and its path within that item."""
    fields = (*POSITION_FIELDS, "path", "id")
    positions = F.transform(
        "nodes",
        lambda node, seq: record(seq=seq, **{name: node[name] for name in fields}),
    )
    parsed = once(parse_nodes(responses, TIMELINE, DETAIL), positions.alias("places"))
    return parsed.select("response_id", F.inline("places"))


def explode_rejects(parsed: DataFrame) -> DataFrame:
    """Return one row per element of ``rejects``. The responses must already be deduplicated."""
    return parsed.select("response_id", F.inline("rejects"), "received_at")


def rejects(responses: DataFrame) -> DataFrame:
    """Return everything rejected during parsing, with its position, rejection reason and JSON text."""
    parsed = parse_items(responses, TIMELINE, DETAIL)
    return explode_rejects(
        once(parsed, "received_at", columns.rejects(TIMELINE, DETAIL).alias("rejects"))
    )


def explode_sightings(parsed: DataFrame) -> DataFrame:
    """Explode ``kept`` posts of distinct responses into catalogue rows without ids, plus ``response_id`` and ``seq``."""
    posts = parsed.select(
        "response_id", "source_instance", "received_at", F.inline("kept")
    )
    return posts.select(
        *envelope_columns(
            F.col("post"), F.col("source_instance"), F.col("received_at")
        ),
        "response_id",
        "seq"
    )


def extract_sightings(responses: DataFrame) -> DataFrame:
    """Apply ``explode_sightings`` to the pages and detail responses of all instances. Posts are not deduplicated."""
    return explode_sightings(
        once(
            parse_threads(responses, TIMELINE, DETAIL),
            "source_instance",
            "received_at",
            "kept",
        )
    )


def check_bodies(responses: DataFrame) -> DataFrame:
    """Return one row per response with its delivery count, body size and whether the body has parseable content."""
    header_cols = ["response_id", "kind", "source_instance", "received_at", "focal_id"]
    body_bytes = F.octet_length("body").cast("long")
    checked = responses.withColumn("json", readable("body"))
    checked = checked.select(
        *header_cols,
        body_bytes.alias("body_bytes"),
        columns.body_status().alias("status")
    )
    delivery_counts = checked.groupBy(checked.columns).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.select(*header_cols, "deliveries", "body_bytes", "status")
