"""Tests for parsing timeline pages and detail responses. All responses, including malformed ones, are synthetic."""

from pyspark.sql import functions as F

from feedlake.operators import detail, responses, timeline
from tests import builders as make
from tests.builders import (
    add_entries,
    create_df,
    member,
    module_entry,
    page_body,
    post_entry,
    response,
    result,
    visibility_wrapper,
)
from tests.compare import collect_tuples


def _make_pages_df(spark, *entry_lists):
    rows = [
        response(response_id, page_body(add_entries(*entries)))
        for response_id, entries in enumerate(entry_lists)
    ]
    return create_df(spark, "responses", rows * 2)


def _make_members(*ids):
    return [member(result(post_id)) for post_id in ids]


def test_uses_first_root_in_document_order_even_if_page_is_malformed(spark):
    def make_root(*entries):
        return {"instructions": [add_entries(*entries)]}

    home = {
        "m_timeline_urt": None,
        "z_timeline_urt": make_root(post_entry(result("1")), 7),
        "a_timeline_urt": make_root(),
    }
    pages_df = create_df(spark, "responses", [response(1, {"data": {"home": home}})])
    assert collect_tuples(timeline.items(pages_df), "id") == [("1",)]


def test_conversation_tail_requires_three_unwrapped_posts_and_valid_module(spark):
    pages_df = _make_pages_df(
        spark,
        [module_entry(*_make_members("1", "2"))],
        [
            module_entry(
                *_make_members("1", "2"), member(visibility_wrapper(result("3")))
            )
        ],
        [module_entry(*_make_members("1", "2", "3"), member(None))],
        [
            module_entry(
                *_make_members("1", "2"),
                member(result("3", quotes=result("3"))),
                member(visibility_wrapper(result("4")))
            )
        ],
    )
    tails_df = timeline.posts(pages_df).filter(
        F.array_contains("post.tags", "conversation_tail")
    )
    assert collect_tuples(tails_df, "response_id", "seq", "post.tags") == [
        (3, 2, ["quote", "conversation_tail"])
    ]


def test_parse_errors_drop_only_affected_part_of_page(spark):
    entries = [
        post_entry(None),
        module_entry(*_make_members("1"), {"item": {}}, *_make_members("lost")),
        post_entry(result("2")),
        post_entry(result("advert"), "promoted-tweet-1"),
        "stray",
        post_entry(result("unreached")),
    ]
    pages_df = _make_pages_df(spark, entries)
    assert collect_tuples(timeline.items(pages_df), "id") == [("1",), ("2",)]
    rejects = collect_tuples(
        responses.rejects(pages_df), "entry_no", "member_no", "reason", "raw"
    )
    assert [reject[:3] for reject in rejects] == [
        (0, -1, "bad_entry"),
        (1, 1, "bad_member"),
        (4, -1, "bad_entry"),
    ]
    assert [reject[3] for reject in rejects[1:]] == ['{"item":{}}', '"stray"']


def test_page_without_cursor_restarts_pagination(spark):
    def make_top_cursor(value):
        return make.cursor_entry("top", value)

    pages_df = _make_pages_df(
        spark,
        [make_top_cursor("a"), make_top_cursor("b"), make_top_cursor("")],
        [make.cursor_entry("bottom", "x")],
        [make_top_cursor("c")],
    )
    assert collect_tuples(timeline.cursor_chain(pages_df).drop("source_instance")) == [
        (0, "b", None, "launch"),
        (1, None, "b", "ptr"),
        (2, "c", None, "launch"),
    ]


def test_thread_filter(spark):
    thread = [
        result("1", "ann"),
        result("2", "bob", quotes=result("9", "cy")),
        result("3", "ann"),
        result("4", "bob"),
    ]
    details = [
        make.detail(n, focal_id, *thread)
        for n, focal_id in enumerate(["2", "9", "absent"])
    ]
    details.append(make.detail(3, "1", result("1", ""), result("2", "bob")))
    posts_df = detail.extract_posts(create_df(spark, "responses", details))
    ids = F.array_join(
        F.sort_array(F.collect_list(F.struct("seq", "post.id")))["id"], ""
    )
    assert collect_tuples(posts_df.groupBy("response_id").agg(ids)) == [
        (0, "124"),
        (1, "129"),
        (2, "12934"),
        (3, "12"),
    ]


def test_custom_stage_receives_each_raw_item_once(spark):
    pages_df = _make_pages_df(
        spark, [post_entry({"custom": "é"}), module_entry(member({}))]
    )
    items_df = timeline.with_item_stage(
        pages_df, lambda df: df.select("tweet_source", "item")
    )
    assert collect_tuples(items_df) == [
        ("timeline", '{"custom":"é"}'),
        ("timeline_conversation", "{}"),
    ]
    assert collect_tuples(
        timeline.with_item_stage(pages_df, timeline.item_sizes), "size"
    ) == [(2,), (14,)]


def test_all_detail_formats_accept_null_result_and_reject_missing_result(spark):
    def make_instruction_variants(item_content: dict) -> list[dict]:
        members = [
            *_make_members("1"),
            {"item": {"itemContent": item_content}},
            *_make_members("2"),
        ]
        entries = [{"content": element["item"]} for element in members]
        add_to_module = {"type": "TimelineAddToModule", "moduleItems": members}
        return [
            add_entries(*entries),
            add_to_module,
            add_entries(module_entry(*members)),
        ]

    payloads = [{"result": None}, {"other": 1}]
    instructions = [
        variant
        for payload in payloads
        for variant in make_instruction_variants(
            {"itemType": "TimelineTweet", "tweet_results": payload}
        )
    ]
    details = [
        response(response_id, make.detail_body(instruction), focal_id="1")
        for response_id, instruction in enumerate(instructions)
    ]
    responses_df = create_df(spark, "responses", details)
    sightings = collect_tuples(
        responses.extract_sightings(responses_df), "response_id", "tweet_id"
    )
    assert sightings == [
        *((n, post_id) for n in range(3) for post_id in "12"),
        (3, "1"),
        (4, "1"),
    ]
    assert collect_tuples(responses.rejects(responses_df), "response_id", "reason") == [
        (n, "bad_entry") for n in (3, 4, 5)
    ]


def test_page_entry_with_null_result_is_rejected(spark):
    pages_df = _make_pages_df(
        spark,
        [
            post_entry(None),
            module_entry(member(None), *_make_members("1")),
            post_entry(result("2")),
        ],
    )
    assert collect_tuples(responses.rejects(pages_df), "entry_no", "reason") == [
        (0, "bad_entry"),
        (1, "bad_member"),
    ]
