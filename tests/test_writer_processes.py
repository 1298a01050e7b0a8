"""Tests for concurrent writers in separate processes that share only the catalogue directory."""

import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest

from feedlake.jobs.store import Store
from feedlake.sources.commits import ABANDONED_AFTER
from tests.builders import new_sightings
from tests.compare import collect_tuples
from tests.writer_process import ROWS


@pytest.fixture
def start_writer():
    """``start_writer(*args)`` starts a ``writer_process`` subprocess that is killed at teardown."""
    processes = []

    def start(*args: str) -> subprocess.Popen:
        command = [sys.executable, "-m", "tests.writer_process", *args]
        pipe = subprocess.PIPE
        processes.append(
            subprocess.Popen(
                command,
                stdin=pipe,
                stdout=pipe,
                text=True,
                cwd=Path(__file__).parents[1],
            )
        )
        return processes[-1]

    yield start
    for process in processes:
        with process:
            process.kill()


def answers(writers: list[subprocess.Popen]) -> list[str]:
    return [writer.stdout.readline().strip() for writer in writers]


def append_concurrently(writers: list[subprocess.Popen]) -> list[str]:
    for writer in writers:
        print(file=writer.stdin, flush=True)
    return answers(writers)


def test_concurrent_writers_insert_rows_exactly_once_when_one_is_killed(
    spark, tmp_path, start_writer
):
    store = Store(spark, str(tmp_path))
    hanging_writer = start_writer(store.catalogue.path, "10", "hang")
    duplicate_writers = [start_writer(store.catalogue.path, "20") for _ in range(2)]
    assert answers([hanging_writer, *duplicate_writers]) == ["ready"] * 3

    for expected_output in (str(ROWS), "hanging"):
        hanging_output, *duplicate_outputs = append_concurrently(
            [hanging_writer, *duplicate_writers]
        )
        assert (hanging_output, sorted(duplicate_outputs)) == (
            expected_output,
            ["0", str(ROWS)],
        )
    hanging_writer.kill()
    assert sorted(append_concurrently(duplicate_writers)) == ["0", str(ROWS)]
    assert [
        store.catalogue.add_sightings(new_sightings(spark, response, ROWS))
        for response in (10, 11)
    ] == [0, ROWS]

    rows = collect_tuples(store.catalogue.read(), "response_id", "seq", "id")
    assert [row[:2] for row in rows] == [
        (response, seq) for response in (10, 11, 20, 21, 22) for seq in range(ROWS)
    ]
    assert len({row_id for *_, row_id in rows}) == len(rows)
    assert store.abandoned_drafts(datetime.now(UTC)) == []
    assert len(store.abandoned_drafts(datetime.now(UTC) + ABANDONED_AFTER)) == 1
