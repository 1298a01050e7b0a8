"""Parse a response body into an array of entries.

Timeline pages and detail responses differ in their layout and in how much data one parse error invalidates. Both are
normalized to the same entry struct, so that all downstream logic is shared:

``instruction_no``, ``entry_no``
    Zero-based indexes. ``entry_no`` is -1 for a malformed instruction.
``entry_id``, ``entry_kind``, ``cursor_value``
    ``entry_kind`` is null for a placeholder that only marks where parsing stopped.
``tweet_source``, ``members``
    The source assigned to the entry's posts, and its raw results as ``struct(member_no, result)``.
``fault``, ``fault_member``, ``list_name``
    Why the entry, or the member at that index, was rejected, and the name of the instruction's list that contains it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from feedlake.functions.arrays import (
    find,
    find_index,
    flat_map,
    let,
    or_empty,
    record,
    take_through_first,
)
from feedlake.functions.documents import is_present, read_object
from feedlake.functions.text import or_blank
from feedlake.schemas import (
    ENTRY,
    INSTRUCTION,
    INSTRUCTION_OUTLINE,
    INT,
    STRING,
    VARIANT,
    struct_of,
)

# Root keys, type names and entry id prefixes used by the feed.
TIMELINE_ROOT_SUFFIX = "timeline_urt"
DETAIL_ROOT = "threaded_conversation_with_injections_v2"
MODULE_TYPE = "TimelineTimelineModule"
POST_ITEM_TYPE = "TimelineTweet"
POST_PREFIX = "tweet-"
CONVERSATION_PREFIX = "home-conversation-"
TOP_CURSOR_PREFIX = "cursor-top-"
BOTTOM_CURSOR_PREFIX = "cursor-bottom-"

# Maps each instruction type that contains entries to the name of its list field.
TIMELINE_LISTS = {"TimelineAddEntries": "entries"}
DETAIL_LISTS = {"TimelineAddEntries": "entries", "TimelineAddToModule": "moduleItems"}

_HEADER_FIELDS = {
    "instruction_no": INT,
    "entry_no": INT,
    "entry_id": STRING,
    "entry_kind": STRING,
    "cursor_value": STRING,
}
_MEMBERS = ArrayType(struct_of(member_no=INT, result=VARIANT))
ENTRY_HEADERS = ArrayType(struct_of(**_HEADER_FIELDS))
ENTRIES = ArrayType(
    struct_of(
        **_HEADER_FIELDS,
        tweet_source=STRING,
        members=_MEMBERS,
        fault=STRING,
        fault_member=INT,
        list_name=STRING,
    )
)


def timeline_instructions(body: Column, element: DataType = INSTRUCTION) -> Column:
    """Extract the instructions under the page's root, which is the first key of ``data.home`` with the root suffix."""

    def parse_home(value_type: DataType) -> Column:
        return read_object(
            body, struct_of(data=struct_of(home=MapType(STRING, value_type)))
        )["data"]["home"]

    def is_root(member: Column) -> Column:
        return (
            member["key"].endswith(TIMELINE_ROOT_SUFFIX) & member["value"].isNotNull()
        )

    def select_root(home: Column) -> Column:
        # The VARIANT fallback sorts the keys. When order matters, re-parse with string values, which never needs it.
        first_root_key = find(F.map_entries(parse_home(STRING)), is_root)["key"]
        keys = F.filter(
            F.map_keys(home), lambda key: key.endswith(TIMELINE_ROOT_SUFFIX)
        )
        return F.try_element_at(
            home, F.when(F.size(keys) > 1, first_root_key).otherwise(F.get(keys, 0))
        )

    return let(parse_home(struct_of(instructions=ArrayType(element))), select_root)[
        "instructions"
    ]


def detail_instructions(body: Column, element: DataType = INSTRUCTION) -> Column:
    """Extract the instructions from a detail response."""
    schema = struct_of(
        data=struct_of(**{DETAIL_ROOT: struct_of(instructions=ArrayType(element))})
    )
    return read_object(body, schema)["data"][DETAIL_ROOT]["instructions"]


def _indexed_entries(instructions: Column, list_fields: dict[str, str]) -> Column:
    """Flatten instructions into entries with their indexes. A malformed instruction yields one null entry."""
    list_name_by_type = F.create_map(
        *(F.lit(item) for pair in list_fields.items() for item in pair)
    )

    def expand_instruction(instruction: Column, instruction_no: Column) -> Column:
        list_name = F.try_element_at(list_name_by_type, instruction["type"])
        entries = F.coalesce(
            *(
                F.when(list_name == name, instruction[name])
                for name in list_fields.values()
            )
        )
        is_malformed = instruction.isNull() | (list_name.isNotNull() & entries.isNull())

        def index_entry(entry: Column, entry_no: Column) -> Column:
            index = F.when(is_malformed, -1).otherwise(entry_no)
            return record(
                instruction_no=instruction_no,
                entry_no=index,
                list_name=list_name,
                entry=entry,
            )

        return F.transform(
            F.when(is_malformed, F.array(F.lit(None))).otherwise(entries), index_entry
        )

    return or_empty(flat_map(instructions, expand_instruction))


def _result(content: Column) -> Column:
    return content["tweet_results"]["result"]


def _member_content(member: Column) -> Column:
    return member["item"]["itemContent"]


def _member_result(member: Column) -> Column:
    content = _member_content(member)
    return F.when(content["itemType"] == POST_ITEM_TYPE, _result(content))


def _is_post_member(member: Column) -> Column:
    return _member_content(member)["itemType"].eqNullSafe(POST_ITEM_TYPE)


def _has_result_field(content: Column) -> Column:
    """Check for a ``result`` field, even a null one. Null is valid in a detail response but not on a timeline page."""
    return F.map_contains_key(content["tweet_results"], "result").eqNullSafe(True)


def _header_fields(place: Column, kind: Column) -> dict[str, Column]:
    entry = place["entry"]
    return {
        "instruction_no": place["instruction_no"],
        "entry_no": place["entry_no"],
        "entry_id": or_blank(entry["entryId"]),
        "entry_kind": kind,
        "cursor_value": F.when(kind.startswith("cursor_"), entry["content"]["value"]),
    }


def _build_entry(
    place: Column,
    kind: Column,
    source: Column,
    results: Column,
    fault: Column,
    fault_member: Column,
) -> Column:
    members = F.transform(
        results, lambda result, member_no: record(member_no=member_no, result=result)
    )
    return record(
        **_header_fields(place, kind),
        tweet_source=source,
        members=or_empty(
            F.filter(members, lambda member: is_present(member["result"]))
        ),
        fault=F.when(place["entry_no"] < 0, "bad_instruction").otherwise(fault),
        fault_member=fault_member,
        list_name=place["list_name"],
    )


def _indexed_timeline_entries(body: Column, element: DataType) -> Column:
    entries = _indexed_entries(timeline_instructions(body, element), TIMELINE_LISTS)
    return take_through_first(entries, lambda place: place["entry"].isNull())


def _timeline_kind(entry: Column) -> Column:
    entry_id = entry["entryId"]
    return (
        F.when(entry_id.startswith(POST_PREFIX), "post")
        .when(entry["content"]["entryType"] == MODULE_TYPE, "module")
        .when(entry_id.startswith(BOTTOM_CURSOR_PREFIX), "cursor_bottom")
        .when(entry_id.startswith(TOP_CURSOR_PREFIX), "cursor_top")
        .when(entry.isNotNull(), "other")
    )


def _parse_timeline_entry(place: Column) -> Column:
    entry = place["entry"]
    members = entry["content"]["items"]
    entry_result = _result(entry["content"]["itemContent"])

    def is_malformed_member(member: Column) -> Column:
        content = _member_content(member)
        return content["itemType"].isNull() | (
            _is_post_member(member) & ~is_present(_result(content))
        )

    def to_entry(classified: Column) -> Column:
        kind = classified["kind"]
        malformed_index = classified["broken_at"]
        is_post = kind == "post"
        is_module = kind == "module"
        is_truncated = is_module & (malformed_index >= 0)
        valid_members = F.when(
            is_truncated, F.slice(members, 1, malformed_index)
        ).otherwise(members)
        is_empty = (is_post & ~is_present(entry_result)) | (
            is_module & members.isNull()
        )
        return _build_entry(
            place,
            kind,
            source=F.when(is_module, "timeline_conversation").otherwise("timeline"),
            results=F.when(is_post, F.array(entry_result)).when(
                is_module, F.transform(valid_members, _member_result)
            ),
            fault=F.when(entry.isNull() | is_empty, "bad_entry").when(
                is_truncated, "bad_member"
            ),
            fault_member=F.when(is_truncated, malformed_index).otherwise(-1),
        )

    return let(
        record(
            kind=_timeline_kind(entry),
            broken_at=find_index(members, is_malformed_member),
        ),
        to_entry,
    )


def timeline_entries(body: Column) -> Column:
    """Parse the entries of a timeline page.

    Parsing stops at a malformed instruction or at an entry that is not an object. A malformed member truncates only its
    module, and an entry without content does not affect other entries.
    """
    return F.transform(
        _indexed_timeline_entries(body, INSTRUCTION), _parse_timeline_entry
    )


def timeline_headings(body: Column) -> Column:
    """Parse only the position, id, kind and cursor value of a page's entries. Much cheaper than a full parse."""
    entries = F.filter(
        _indexed_timeline_entries(body, INSTRUCTION_OUTLINE),
        lambda place: place["entry"].isNotNull(),
    )
    return F.transform(
        entries,
        lambda place: record(**_header_fields(place, _timeline_kind(place["entry"]))),
    )


def _parse_detail_entry(place: Column) -> Column:
    entry = place["entry"]
    content = entry["content"]
    entry_result = _result(content["itemContent"])
    has_result_field = _has_result_field(content["itemContent"])
    entry_kind = (
        F.when(entry["item"].isNotNull(), "member")
        .when(content["entryType"] == MODULE_TYPE, "module")
        .when(
            has_result_field
            | F.exists(
                F.map_values(content["itemContent"]["tweet_results"]), is_present
            ),
            "post",
        )
        .when(place["entry_no"] >= 0, "other")
    )

    def is_malformed_member(member: Column) -> Column:
        return member.isNull() | (
            _is_post_member(member) & ~_has_result_field(_member_content(member))
        )

    def to_entry(kind: Column) -> Column:
        is_post = kind == "post"
        is_member = kind == "member"
        is_module = kind == "module"
        is_malformed = (
            F.when(is_post, ~has_result_field)
            .when(is_member, is_malformed_member(entry))
            .when(is_module, F.exists(or_empty(content["items"]), is_malformed_member))
            .otherwise(entry.isNull())
        )
        results = (
            F.when(is_malformed, None)
            .when(is_post, F.array(entry_result))
            .when(is_member, F.array(_member_result(entry)))
            .when(is_module, F.transform(content["items"], _member_result))
        )
        return _build_entry(
            place,
            kind,
            F.lit("detail"),
            results,
            F.when(is_malformed, "bad_entry"),
            F.lit(-1),
        )

    return let(entry_kind, to_entry)


def detail_entries(body: Column) -> Column:
    """Parse a detail response's entries, stopping at the first error of any kind. A malformed entry has no results."""
    entries = F.transform(
        _indexed_entries(detail_instructions(body), DETAIL_LISTS), _parse_detail_entry
    )
    return take_through_first(entries, lambda entry: entry["fault"].isNotNull())


def saved_entry_results(body: Column) -> Column:
    """Extract the raw results from a single-entry file.

    Return null unless the entry is a post or a conversation and all of its results are present.
    """

    def extract_results(entry: Column) -> Column:
        entry_id = entry["entryId"]
        content = entry["content"]
        post_results = F.array(_result(content["itemContent"]))
        member_results = F.transform(
            content["items"], lambda member: _result(_member_content(member))
        )
        return F.when(entry_id.contains(POST_PREFIX), post_results).when(
            entry_id.contains(CONVERSATION_PREFIX), member_results
        )

    return let(
        let(read_object(body, ENTRY), extract_results),
        lambda values: F.when(F.forall(values, is_present), values),
    )
