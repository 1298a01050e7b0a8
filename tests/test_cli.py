"""End-to-end CLI tests, from ingesting captured responses to importing the catalogue at another site."""

import json

import pytest

from feedlake.cli import main
from feedlake.jobs.instance import update_work_list
from feedlake.jobs.store import Store
from feedlake.plans.registry import QUERIES
from feedlake.sources.captures import write_responses
from tests.builders import article, at, create_df, page, post_entry, result, sighting
from tests.compare import collect_tuples


def test_stream_expire_export_and_import(spark, tmp_path, capsys):
    inbox, source_store, dump, target_store = (
        str(tmp_path / name) for name in ("inbox", "here", "dump", "there")
    )
    pages = [page(1, result("old")), page(2, result("new"), received_at=at(days=5))]
    write_responses(create_df(spark, "responses", pages), inbox)
    main(
        [
            "stream",
            "ingest",
            "--inbox",
            inbox,
            "--format",
            "json",
            "--store",
            source_store,
            "--once",
        ]
    )
    main(["retention", "--store", source_store, "--as-of", at(days=31).isoformat()])
    assert "catalogue: 1 rows deleted" in capsys.readouterr().out
    main(["export", "--store", source_store, "--to", dump])
    main(["import", "--dump", dump, "--store", target_store])
    assert collect_tuples(
        Store(spark, target_store).catalogue.read(), "tweet_id", "created_at"
    ) == [("new", at(days=5))]


def test_follower_is_listed_until_unfollowed(spark, tmp_path, capsys):
    store_args = ["--store", str(tmp_path)]
    progress_path = f"{tmp_path}/post_states/_progress"
    main(["refresh", *store_args])
    Store(spark, str(tmp_path)).catalogue.load(
        create_df(spark, "catalogue", [sighting(1, "a")])
    )
    for command in (
        ["followers"],
        ["refresh"],
        ["unfollow", progress_path],
        ["followers"],
        ["retired"],
    ):
        main([*command, *store_args])
    assert capsys.readouterr().out.splitlines() == [
        "0 sightings folded in",
        f"catalogue: {progress_path} has 1 files unread, of which 0 have expired",
        "1 sightings folded in",
    ]
    with pytest.raises(SystemExit, match="follows no table"):
        main(["unfollow", progress_path, *store_args])


def test_assigned_includes_posts_reassigned_from_another_instance(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path))
    pages = [
        page(1, article("orphan"), instance="down"),
        page(2, article("own"), received_at=at(days=1)),
    ]
    update_work_list(
        create_df(spark, "responses", pages),
        store.catalogue.path,
        store.requests.path,
        batches=1,
    )
    main(
        [
            "assigned",
            "--store",
            store.path,
            "--instance",
            "box-a",
            "--as-of",
            at(days=1).isoformat(),
        ]
    )
    assert [
        line.split("|")[1].strip() for line in capsys.readouterr().out.splitlines()[3:5]
    ] == ["orphan", "own"]


def test_inspect_prints_summaries(spark, tmp_path, capsys):
    post = result(
        "1", text="two\nlines", legacy={"created_at": "Mon Mar 02 10:05:00 +0100 2026"}
    )
    (tmp_path / "entry.json").write_text(json.dumps(post_entry(post)))
    main(["inspect", str(tmp_path)])
    assert capsys.readouterr().out.strip().splitlines() == [
        "[1] @unknown (unknown) | 2026-03-02 09:05:00",
        "9 two lines",
        "Media: 0 | Tags: tweet | Source: timeline",
        "ReplyTo: None | Quote: None | Retweet: None",
    ]


def test_queries_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "request_report", "--data", sample_dir])
    assert "rate_limited" in capsys.readouterr().out


def test_exits_when_required_setting_is_missing():
    with pytest.raises(SystemExit):
        main(["service", "--responses", "somewhere"])
