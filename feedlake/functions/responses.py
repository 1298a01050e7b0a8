"""Column expressions that parse a response row into array columns, each derived from the previous ones:

``body`` -> ``json`` -> ``entries`` -> ``items`` -> ``nodes`` -> ``posts`` -> ``focal`` and ``kept``; and ``rejects``.

Each response is a single document of bounded size, so all order-dependent logic is applied within its row.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions import entries as layouts
from feedlake.functions import results
from feedlake.functions.arrays import count_where, find, flat_map, let, record
from feedlake.functions.documents import (
    cast_variant,
    json_text,
    read_column,
    read_object,
)
from feedlake.functions.fields import author_id, post_record
from feedlake.schemas import STRING, VARIANT, struct_of
from feedlake.session import cached_expression

TIMELINE, DETAIL = "timeline", "detail"
POSITION_FIELDS = ("instruction_no", "entry_no", "member_no")

# Minimum number of main posts for a timeline conversation to have a tail whose full thread is worth fetching.
TAIL_START = 3

_ENTRIES = {TIMELINE: layouts.timeline_entries, DETAIL: layouts.detail_entries}
_INSTRUCTIONS = {
    TIMELINE: layouts.timeline_instructions,
    DETAIL: layouts.detail_instructions,
}


def _by_kind(
    build_expr: Callable[[str], Column], kinds: tuple[str, ...] = (TIMELINE, DETAIL)
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, build_expr(kind)) for kind in kinds)
    )


def _is_object(body: Column) -> Column:
    return read_object(body, struct_of(errors=STRING)).isNotNull()


def body_status() -> Column:
    """Classify the response body as ``missing``, ``malformed``, ``no_instructions`` or ``ok``."""
    body = F.col("json")
    instructions = _by_kind(
        lambda kind: _INSTRUCTIONS[kind](body, struct_of(type=STRING))
    )
    return (
        F.when(body.isNull() | (body == ""), "missing")
        .when(F.size(instructions) > 0, "ok")
        .when(_is_object(body), "no_instructions")
        .otherwise("malformed")
    )


@cached_expression
def document(*kinds: str) -> Column:
    """Parse a response of one of ``kinds`` into ``struct(json, value)``. ``value`` comes from ``functions.entries``."""
    return read_column(
        "body",
        lambda text: _by_kind(lambda kind: _ENTRIES[kind](text), kinds),
        layouts.ENTRIES,
    )


def is_main_post(item: Column) -> Column:
    """Check whether a module's item counts towards the length of its conversation."""
    return (item["status"] == "ok") & ~item["was_wrapped"]


@cached_expression
def items() -> Column:
    """Return the raw results of all entries, each with its position and the output of ``results.classify_result``.

    ``is_tail`` marks the last main post of a well-formed timeline conversation with at least ``TAIL_START`` of them.
    """

    def classify_member(member: Column) -> Column:
        return results.classify_result(member["result"], member_no=member["member_no"])

    def build_items(entry: Column, members: Column, main_indices: Column) -> Column:
        can_have_tail = (entry["tweet_source"] == "timeline_conversation") & entry[
            "fault"
        ].isNull()
        tail_index = F.when(
            can_have_tail & (F.size(main_indices) >= TAIL_START),
            F.array_max(main_indices),
        )

        def build_item(member: Column) -> Column:
            return record(
                **{
                    name: entry[name]
                    for name in ("instruction_no", "entry_no", "entry_id", "entry_kind")
                },
                **{
                    name: member[name]
                    for name in ("member_no", *results.CLASSIFICATION_FIELDS)
                },
                tweet_source=entry["tweet_source"],
                main_posts=F.size(main_indices).cast("long"),
                is_tail=member["member_no"].eqNullSafe(tail_index),
            )

        return F.transform(members, build_item)

    def extract_items(entry: Column) -> Column:
        def annotate_members(members: Column) -> Column:
            return let(
                F.filter(members, is_main_post)["member_no"],
                lambda indices: build_items(entry, members, indices),
            )

        return let(F.transform(entry["members"], classify_member), annotate_members)

    return flat_map(F.col("entries"), extract_items)


@cached_expression
def nodes() -> Column:
    """Expand each valid item and its embedded posts into nodes, in emission order, with the item's metadata."""
    item_fields = (*POSITION_FIELDS, "entry_kind", "tweet_source", "is_tail")
    return flat_map(
        F.col("items"),
        lambda item: results.expand_tree(
            item, **{name: item[name] for name in item_fields}
        ),
    )


@cached_expression
def posts() -> Column:
    """Build the post record for every node, as ``struct(seq, post)``."""

    def build_post(node: Column, seq: Column) -> Column:
        return record(
            seq=seq,
            post=post_record(
                node, node["tweet_source"], F.col("received_at"), node["is_tail"]
            ),
        )

    return F.transform("nodes", build_post)


def post_author_ids() -> Column:
    """Build ``posts`` with only the two fields that the thread filter reads: ``id`` and ``author_id``."""
    author_schema = struct_of(legacy=struct_of(user_id_str=STRING))

    def build_post(node: Column, seq: Column) -> Column:
        author = author_id(cast_variant(node["result"], author_schema))
        return record(seq=seq, post=record(id=node["id"], author_id=author))

    return F.transform("nodes", build_post)


def focal_post() -> Column:
    """Return the first of the ``posts`` matching a detail response's ``focal_id``, or null for a timeline page."""
    return F.when(
        F.col("kind") == DETAIL,
        find(F.col("posts"), lambda row: row["post"]["id"] == F.col("focal_id")),
    )


def filter_thread_posts() -> Column:
    """Filter ``posts`` to those up to and including the ``focal`` post, plus later posts by the same author.

    If there is no focal post, or its author id is empty, all posts are kept.
    """
    author = F.col("focal.post.author_id")
    thread = F.filter(
        "posts",
        lambda row: (row["seq"] <= F.col("focal.seq"))
        | (row["post"]["author_id"] == author),
    )
    return F.when(author != "", thread).otherwise(F.col("posts"))


@cached_expression
def rejects(*kinds: str) -> Column:
    """Return each rejected body, instruction, entry, member and item with its position, reason and raw JSON.

    Entries do not retain their raw JSON, so the few bodies with a malformed entry are parsed again to extract it.
    """
    body = F.col("json")

    def build_reject(position: list[Column], reason: Column, raw: Column) -> Column:
        return record(
            **dict(zip(POSITION_FIELDS, position, strict=True)), reason=reason, raw=raw
        )

    def reject_entry(instructions: Column, entry: Column) -> Column:
        instruction_no = entry["instruction_no"]
        entry_no = entry["entry_no"]
        member_no = entry["fault_member"]
        path = F.concat_ws(
            "",
            F.lit("$"),
            F.when(
                entry_no >= 0, F.format_string(".%s[%d]", entry["list_name"], entry_no)
            ),
            F.when(member_no >= 0, F.format_string(".content.items[%d]", member_no)),
        )
        raw = json_text(
            cast_variant(F.get(instructions, instruction_no), VARIANT, path)
        )
        return build_reject(
            [instruction_no, entry_no, member_no],
            entry["fault"],
            F.coalesce(raw, F.lit("null")),
        )

    def reject_item(item: Column) -> Column:
        return build_reject(
            [item[name] for name in POSITION_FIELDS],
            item["status"],
            json_text(item["result"]),
        )

    malformed = F.filter("entries", lambda entry: entry["fault"].isNotNull())
    raw_instructions = F.when(
        F.size(malformed) > 0,
        _by_kind(lambda kind: _INSTRUCTIONS[kind](body, VARIANT), kinds),
    )
    element_rejects = F.concat(
        let(
            raw_instructions,
            lambda raw: F.transform(malformed, lambda entry: reject_entry(raw, entry)),
        ),
        F.transform(
            F.filter("items", lambda item: item["status"] != "ok"), reject_item
        ),
    )
    body_reject = F.array(
        build_reject(
            [F.lit(-1)] * len(POSITION_FIELDS), F.lit("bad_body"), F.col("body")
        )
    )
    return F.when((F.size("entries") == 0) & ~_is_object(body), body_reject).otherwise(
        element_rejects
    )


def count_of_kind(array_col: str, *entry_kinds: str) -> Column:
    """Count the ``entries``, ``items`` or ``nodes`` with one of ``entry_kinds``, defaulting to any non-null kind."""
    kinds = F.col(array_col)["entry_kind"]
    return count_where(
        kinds, lambda kind: kind.isin(*entry_kinds) if entry_kinds else kind.isNotNull()
    )
