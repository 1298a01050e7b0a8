import itertools
import os
from collections.abc import Callable

import pytest

from feedlake.operators import skew
from feedlake.session import get_session
from feedlake.sources import files, skipping
from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a half-hour offset and daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task, since tasks can be retried on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the thresholds so that a few rows count as a hot key and small tests exercise the large-data code paths."""
    monkeypatch.setattr(skew, "TASK_ROWS", 3)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(skipping, "FEW_IDS", 1)


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate an application crash by making one call to a method raise, before or after it executes."""

    def inject_failure(target, method: str, call: int = 1, after: bool = False) -> None:
        original = getattr(target, method)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(target, method, wrapper)

    return inject_failure


@pytest.fixture
def cut_in(monkeypatch):
    """Simulate a race condition by executing a concurrent run just before one call to a method."""

    def inject_race(
        target, method: str, concurrent_action: Callable[[], object], call: int = 1
    ) -> None:
        original = getattr(target, method)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) == call:
                with files.independent_run():
                    concurrent_action()
            return original(*args, **kwargs)

        monkeypatch.setattr(target, method, wrapper)

    return inject_race
