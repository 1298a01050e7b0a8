"""A commit log of versioned directories that serializes changes to a table from any number of concurrent writers.

::

    _drafts/_<run>-<token>/                 an uncommitted change, invisible to readers
    commits/<thousands>/<version>/          a committed change: its Parquet directories and ``_commit.json``

Commits use optimistic concurrency: a draft is published by renaming it to the next version. If writers race for a
version, one rename succeeds, and the others inspect that commit and retry with the next version. There are no locks, so
a stalled writer blocks no one. This requires atomic directory renames, as provided by HDFS, POSIX mounts and
hierarchical object stores.
"""

import json
import posixpath
import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from feedlake.functions.times import as_utc
from feedlake.sources import files

# Commits per shard directory. Sharding avoids listing every commit to find the latest one.
SHELF = 1000

# No write takes this long, so a draft this old must have been orphaned by a killed run.
ABANDONED_AFTER = timedelta(days=7)

# Set to true to declare that storage using one of the schemes below supports atomic directory renames.
ATOMIC_RENAME_SETTING = "spark.feedlake.storage.renamesAtomically"

# URI schemes of object stores that by default rename a directory by copying its files one by one.
_OBJECT_STORE_SCHEMES = {
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}

_COMMIT_FILE = "_commit.json"


class CommitLog:
    """The commit log of the table at ``path``. Versions are consecutive and start at 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = f"{path}/commits"

    def create(self) -> None:
        """Create the log directory if it does not exist, marking the path as a table."""
        self._require_atomic_rename()
        files.make_folder(self.spark, self._root)

    def exists(self) -> bool:
        """Return whether the path is a table with a commit log rather than plain Parquet."""
        return bool(files.find(self.spark, self.path, "commits"))

    def folder(self, version: int) -> str:
        """Return the directory path of a commit."""
        return f"{self._root}/{version // SHELF:09d}/{version:012d}"

    def pattern(self, name: str) -> str:
        """Return a glob that matches ``name`` in every commit."""
        return f"{self._root}/*/*/{name}"

    def find(self, name: str) -> list[tuple[int, str]]:
        """Return the version and relative path of each glob match across all commits."""
        split_paths = (
            path.split("/")
            for path in files.find(self.spark, self._root, f"*/*/{name}")
        )
        depth = name.count("/") + 1
        return [
            (int(parts[-depth - 1]), "/".join(parts[-depth:])) for parts in split_paths
        ]

    def last_version(self) -> int:
        """Return the latest commit version, or -1 if there are no commits."""
        if not (shard := files.find_last(self.spark, self._root, "[0-9]*")):
            return -1
        latest = files.find_last(self.spark, shard, "[0-9]*")
        return (
            int(posixpath.basename(latest))
            if latest
            else int(posixpath.basename(shard)) * SHELF - 1
        )

    def shelves_before(self, version: int) -> list[str]:
        """List shards whose commits all precede ``version``, excluding the latest two, which writers may be reading."""
        shards = files.find(self.spark, self._root, "[0-9]*")[:-2]
        return [
            shard
            for shard in shards
            if int(posixpath.basename(shard)) < version // SHELF
        ]

    def abandoned_drafts(self, as_of: datetime) -> list[str]:
        """List drafts last modified more than ``ABANDONED_AFTER`` before ``as_of``."""
        return files.find_older(
            self.spark, self.path, "_drafts/_*", as_utc(as_of) - ABANDONED_AFTER
        )

    def entry(self, version: int) -> dict:
        """Read a commit's metadata entry."""
        if not (
            text := files.read_text(
                self.spark, f"{self.folder(version)}/{_COMMIT_FILE}"
            )
        ):
            raise FileNotFoundError(f"commit {version} of {self.path} is missing")
        return json.loads(text)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new staging directory path for a change. The directory is deleted on exit unless published."""
        self._require_atomic_rename()
        draft_dir = f"{self.path}/_drafts/_{files.run_id()}-{secrets.token_hex(6)}"
        try:
            yield draft_dir
        finally:
            files.remove_owned_path(self.spark, draft_dir)

    def publish(
        self, draft: str, build_entry: Callable[[int], dict | None]
    ) -> dict | None:
        """Publish a draft as the next commit and return its entry, including its ``version``.

        ``build_entry(version)`` returns the entry to commit after that version, or None to abort. It is called again
        whenever another writer commits first.
        """
        name = posixpath.basename(draft)
        while (entry := build_entry(latest := self.last_version())) is not None:
            entry = entry | {"version": latest + 1, "draft": name}
            target = self.folder(latest + 1)
            files.write_text(
                self.spark,
                f"{draft}/{_COMMIT_FILE}",
                json.dumps(entry, separators=(",", ":")),
            )
            files.make_folder(self.spark, posixpath.dirname(target))
            if not files.exists(self.spark, target):
                files.rename_own(self.spark, draft, target)
                if self.entry(latest + 1)["draft"] == name:
                    return entry
                if files.exists(self.spark, nested_draft := f"{target}/{name}"):
                    files.rename_own(self.spark, nested_draft, draft)
        return None

    def record(self, build_entry: Callable[[int], dict | None]) -> dict | None:
        """Publish a metadata-only commit; see ``publish``."""
        with self.draft() as draft:
            return self.publish(draft, build_entry)

    def _require_atomic_rename(self) -> None:
        scheme = files.scheme(self.spark, self.path)
        if (
            scheme in _OBJECT_STORE_SCHEMES
            and self.spark.conf.get(ATOMIC_RENAME_SETTING, "false").lower() != "true"
        ):
            raise ValueError(
                f"{scheme} storage renames by copying, so writers of {self.path} could overwrite each other's commits; "
                f"if this storage does rename folders in one step, set {ATOMIC_RENAME_SETTING} to true"
            )
