"""A Parquet table with upserts whose cost scales with the size of the change, not of the table."""

import secrets
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.schemas import BOOLEAN, LONG, struct_of
from feedlake.session import empty_table
from feedlake.sources import files
from feedlake.sources.commits import CommitLog

COMPACT_AFTER = 32

_METADATA_SCHEMA = struct_of(_layer=LONG, _deleted=BOOLEAN)


class _Layer(NamedTuple):
    """The rows one commit wrote to ``folder``. They carry a random ``tag``, as the version is unknown until commit."""

    version: int
    folder: str
    tag: int


class _State(NamedTuple):
    """The active ``layers``, oldest first, and the version ``number`` of the latest upsert."""

    layers: list[_Layer]
    number: int


class KeyedTable:
    """A merge-on-read table. Each upsert adds a layer of changed rows, and reads return the latest row per ``key``.

    Concurrent upserts are safe: layers are applied in commit order, and an interrupted upsert leaves the table
    unchanged. After ``COMPACT_AFTER`` upserts the layers are compacted into one.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: list[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.commits = CommitLog(spark, path)

    def last_version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return self._state().number

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._state().layers)

    def upsert(
        self, rows: DataFrame, delete: Column | None = None, version: int | None = None
    ) -> None:
        """Insert or replace ``rows``, which must be unique by key. Where ``delete`` is true, delete the key instead.

        Upserts are idempotent. A single writer whose rows derive from the stored ones can assign each ``version``
        itself and compare it with ``last_version`` to apply the change exactly once.
        """

        def append_layer(state: _State, layer: _Layer) -> _State:
            return _State(
                [*state.layers, layer], state.number + 1 if version is None else version
            )

        self._add_layer(
            rows.withColumn("_deleted", F.lit(False) if delete is None else delete),
            append_layer,
        )

    def upsert_once(self, rows: DataFrame, version: int) -> bool:
        """Upsert a change derived from the stored rows. Return False if this or a later version is already applied."""

        def append_if_newer(state: _State, layer: _Layer) -> _State | None:
            return (
                _State([*state.layers, layer], version)
                if state.number < version
                else None
            )

        return self._add_layer(
            rows.withColumn("_deleted", F.lit(False)), append_if_newer
        )

    def delete_where(self, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return their count. They remain in storage until compaction."""
        to_delete_df = self.read().filter(condition)
        if count := to_delete_df.count():
            self.upsert(to_delete_df, delete=F.lit(True))
        return count

    def compact(self) -> None:
        """Merge all layers into one, preserving concurrent upserts. Abort if another compaction commits first.

        Replaced folders are retained for in-flight readers. Those this run wrote are deleted by its next compaction.
        """
        for version, folder in self._replaced():
            if files.is_own(folder):
                files.remove_owned_path(
                    self.spark, f"{self.commits.folder(version)}/{folder}"
                )
        input_layers = self._state().layers

        def replace_layers(state: _State, layer: _Layer) -> _State | None:
            are_active = state.layers[: len(input_layers)] == input_layers
            return (
                state._replace(layers=[layer, *state.layers[len(input_layers) :]])
                if are_active
                else None
            )

        if input_layers:
            self._write(
                self._merged(input_layers).withColumn("_deleted", F.lit(False)),
                replace_layers,
            )

    def retired_files(self) -> list[str]:
        """Return the paths that can be purged: folders replaced by compaction, followed by old commits."""
        replaced = [
            f"{self.commits.folder(version)}/{folder}"
            for version, folder in self._replaced()
        ]
        return replaced + self.commits.shelves_before(
            min((layer.version for layer in self._state().layers), default=0)
        )

    def _add_layer(
        self, rows: DataFrame, place: Callable[[_State, _Layer], _State | None]
    ) -> bool:
        entry = self._write(rows, place)
        if entry and len(entry["layers"]) > COMPACT_AFTER:
            self.compact()
        return entry is not None

    def _replaced(self) -> list[tuple[int, str]]:
        stored_folders = self.commits.find("rows-*")
        active_versions = {layer.version for layer in self._state().layers}
        return [
            (version, folder)
            for version, folder in stored_folders
            if version not in active_versions
        ]

    def _state(self, version: int | None = None) -> _State:
        if (version := self.commits.last_version() if version is None else version) < 0:
            return _State([], -1)
        entry = self.commits.entry(version)
        return _State([_Layer(*layer) for layer in entry["layers"]], entry["number"])

    def _merged(self, layers: list[_Layer]) -> DataFrame:
        if not layers:
            return empty_table(self.spark, self.schema)
        storage_schema = StructType(self.schema.fields + _METADATA_SCHEMA.fields)
        folders = (
            f"{self.commits.folder(layer.version)}/{layer.folder}" for layer in layers
        )
        df = self.spark.read.schema(storage_schema).parquet(*folders)
        if len(layers) > 1:
            values = F.struct(
                *(name for name in storage_schema.names if name not in self.key)
            )
            layer_order = F.array_position(
                F.lit([layer.tag for layer in layers]), F.col("_layer")
            )
            df = (
                df.groupBy(*self.key)
                .agg(F.max_by(values, layer_order).alias("_row"))
                .select(*self.key, "_row.*")
            )
        return df.filter(~F.col("_deleted")).select(*self.schema.names)

    def _write(
        self, rows: DataFrame, place: Callable[[_State, _Layer], _State | None]
    ) -> dict | None:
        folder = f"rows-{files.run_id()}"
        tag = secrets.randbits(63)

        def build_next_entry(version: int) -> dict | None:
            state = place(self._state(version), _Layer(version + 1, folder, tag))
            return state and state._asdict()

        with self.commits.draft() as staging_dir:
            tagged_df = rows.select(
                *self.schema.names, F.lit(tag).cast("long").alias("_layer"), "_deleted"
            )
            tagged_df.write.parquet(f"{staging_dir}/{folder}")
            return self.commits.publish(staging_dir, build_next_entry)
