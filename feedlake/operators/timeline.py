"""Tables derived from timeline pages. Responses that were delivered more than once are deduplicated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import last, let, record
from feedlake.functions.documents import json_text, read_column, readable
from feedlake.functions.entries import (
    ENTRY_HEADERS,
    timeline_headings,
    timeline_instructions,
)
from feedlake.functions.responses import TIMELINE, count_of_kind, is_main_post
from feedlake.operators import responses as stages
from feedlake.operators.responses import ITEM_KEY, once
from feedlake.operators.sequences import Ordering, with_previous
from feedlake.schemas import INSTRUCTION_OUTLINE
from feedlake.session import cached_expression

ItemStage = Callable[[DataFrame], DataFrame]


@cached_expression
def _parse_headings() -> Column:
    return read_column("body", timeline_headings, ENTRY_HEADERS)["value"]


def instructions(responses: DataFrame) -> DataFrame:
    """Return one row per instruction on each page, regardless of type, with its entry count."""

    def summarize_instruction(instruction: Column, instruction_no: Column) -> Column:
        entry_count = F.array_size(instruction["entries"]).cast("long")
        return record(
            instruction_no=instruction_no,
            instruction_type=instruction["type"],
            entries=entry_count,
        )

    outlines = let(
        readable("body"), lambda body: timeline_instructions(body, INSTRUCTION_OUTLINE)
    )
    summaries = F.transform(outlines, summarize_instruction).alias("instructions")
    return once(stages.filter_by_kind(responses, TIMELINE), summaries).select(
        "response_id", F.inline("instructions")
    )


def entries(responses: DataFrame) -> DataFrame:
    """Return one row per parsed entry, with its kind and, for cursor entries, the cursor value."""
    pages = once(
        stages.filter_by_kind(responses, TIMELINE), _parse_headings().alias("entries")
    )
    return pages.select("response_id", F.inline("entries"))


def count_entries_by_family(responses: DataFrame) -> DataFrame:
    """Count entries and pages by entry kind and ID prefix, to show what the parser ignores as ``other``."""
    id_family = F.regexp_extract("entry_id", r"^(?:[A-Za-z]+-)*", 0).alias("id_family")
    return (
        entries(responses)
        .groupBy("entry_kind", id_family)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("response_id").alias("pages"),
        )
    )


def items(responses: DataFrame) -> DataFrame:
    """Return one row per raw result in a post entry or conversation module, including unusable results."""
    return stages.explode_items(responses, TIMELINE).select(
        *ITEM_KEY, "tweet_source", "status", "was_wrapped", "id"
    )


def extract_module_main_posts(responses: DataFrame) -> DataFrame:
    """Return the main posts of each conversation module, with their count and a flag for the conversation's tail."""
    is_main = (F.col("entry_kind") == "module") & is_main_post(
        F.struct("status", "was_wrapped")
    )
    return stages.explode_items(responses, TIMELINE, is_main).select(
        *ITEM_KEY, "id", "main_posts", "is_tail"
    )


def find_conversation_tails(responses: DataFrame) -> DataFrame:
    """Return the last main post of each conversation that is long enough to justify fetching its full thread."""
    return stages.explode_items(responses, TIMELINE, F.col("is_tail")).select(
        *ITEM_KEY, "id", "main_posts"
    )


def with_item_stage(responses: DataFrame, stage: ItemStage) -> DataFrame:
    """Explode pages into items and apply ``stage`` to their key, ``tweet_source`` and JSON string ``item``."""
    items_df = stages.explode_items(responses, TIMELINE)
    return stage(
        items_df.select(
            *ITEM_KEY, "tweet_source", json_text(F.col("result")).alias("item")
        )
    )


def item_sizes(items: DataFrame) -> DataFrame:
    """Return each item's length in characters without parsing it. Can be used as an ``ItemStage``."""
    return items.select(
        *ITEM_KEY, "tweet_source", F.length("item").cast("long").alias("size")
    )


def posts(responses: DataFrame) -> DataFrame:
    """Return ``(response_id, source_instance, seq, post)`` for every post on every page, including embedded posts."""
    pages = once(stages.parse_posts(responses, TIMELINE), "source_instance", "posts")
    return pages.select("response_id", "source_instance", F.inline("posts"))


def stats(responses: DataFrame) -> DataFrame:
    """Count each page's entries by kind and the posts extracted from them."""
    return once(
        stages.parse_nodes(responses, TIMELINE),
        count_of_kind("entries").alias("total_entries"),
        count_of_kind("entries", "post").alias("entries_tweet"),
        count_of_kind("entries", "module").alias("entries_module"),
        count_of_kind("entries", "cursor_top", "cursor_bottom").alias("entries_cursor"),
        count_of_kind("nodes", "module").alias("items_from_module"),
        F.size("nodes").cast("long").alias("total_items_loaded"),
    )


def with_cursors(responses: DataFrame) -> DataFrame:
    """Return ``next_cursor`` for each page delivery: the last non-empty top cursor, used to request newer posts."""

    def is_top_cursor(entry: Column) -> Column:
        return (entry["entry_kind"] == "cursor_top") & (entry["cursor_value"] != "")

    next_cursor = last(F.filter(_parse_headings(), is_top_cursor))[
        "cursor_value"
    ].alias("next_cursor")
    return stages.filter_by_kind(responses, TIMELINE).select(
        "response_id", "source_instance", "received_at", next_cursor
    )


def extract_page_cursors(responses: DataFrame) -> DataFrame:
    """Return the output of ``with_cursors``, deduplicated to one row per page."""
    return with_cursors(responses).distinct()


def request_context(cursor: Column) -> Column:
    """Return the request context: ``launch`` if the cursor is null, otherwise ``ptr`` (pull to refresh)."""
    return F.when(cursor.isNull(), "launch").otherwise("ptr")


def cursor_chain(responses: DataFrame) -> DataFrame:
    """Return each page's next cursor and its request cursor, taken from the same instance's previous page."""
    ordering = Ordering.by_time(["source_instance"], "received_at", "response_id")
    request_cursor = F.col("previous.next_cursor")
    pages = stages.filter_by_kind(responses, TIMELINE)
    return with_previous(
        extract_page_cursors(pages), ordering, "next_cursor", outline=pages
    ).select(
        "response_id",
        "source_instance",
        "next_cursor",
        request_cursor.alias("request_cursor"),
        request_context(request_cursor).alias("request_context"),
    )
