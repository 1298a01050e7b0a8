"""JDBC access to the relational copy of the catalogue that collectors query."""

import logging
import math
import re
import secrets
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import floor_div
from feedlake.operators.skew import small_lookup_join
from feedlake.schemas import CATALOGUE_DUMP
from feedlake.session import empty_table, is_single_process
from feedlake.sources.catalogue import RETENTION, retention_cutoff
from feedlake.sources.interchange import to_dump
from feedlake.sources.scratch import materialize, materialize_with_metrics, scratch_path

log = logging.getLogger(__name__)

URL_SETTING = "spark.feedlake.database.url"
CONNECTIONS, ROWS_PER_COMMIT = 4, 100_000

# Rows are fetched by ID range. This many ranges is enough to skip most rows between sparse IDs.
_FETCH_RANGES = 256

_VALUE_COLUMNS = '"tweet_id", "tweet_data", "machine_data", "created_at"'

# Stop embedded Derby from writing a log file to the working directory, and tune it for bulk loads.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.field": "java.lang.System.err",
    "derby.language.sequence.preallocator": 10_000,
    "derby.storage.pageCacheSize": 4_000,
    "derby.storage.logBufferSize": 2**20,
    "derby.storage.logSwitchInterval": 2**25,
    "derby.storage.checkpointInterval": 2**27,
}


@dataclass(frozen=True)
class _Dialect:
    jdbc_class: str
    text: str
    json: str
    timestamp: str


_DIALECTS = {
    "postgresql": _Dialect("org.postgresql.Driver", "TEXT", "JSONB", "TIMESTAMPTZ"),
    "derby": _Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "VARCHAR(1000)",
        "CLOB",
        "TIMESTAMP",
    ),
}


def default_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL configured in the session's ``URL_SETTING``.

    If unset, local mode falls back to a new embedded Derby database: in the scratch directory if that is on local
    disk, otherwise in memory. Other processes cannot access that database, so there is no default on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url or not is_single_process(spark):
        return url
    properties = spark._jvm.java.lang.System.getProperties()
    for name, value in _EMBEDDED_SETTINGS.items():
        properties.putIfAbsent(name, str(value))
    scratch_uri = urlparse(scratch_path(spark, "database"))
    subprotocol = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{subprotocol}:{scratch_uri.path};create=true"


class CatalogueDatabase:
    """A table of sightings in PostgreSQL or Derby, accessed by at most ``connections`` concurrent tasks.

    Tasks never write directly to the target table. They write to a staging table, where task retries are harmless,
    and a single transaction then inserts the rows missing from the target. Loads are therefore atomic, and readers
    never see duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        table: str = "tweet_catalogue",
        connections: int = CONNECTIONS,
    ):
        if not url or not url.strip():
            raise ValueError(
                f"a database address is required: set {URL_SETTING} to a JDBC URL"
            )
        if not (vendor_match := re.match(rf"jdbc:({'|'.join(_DIALECTS)}):", url)):
            raise ValueError(
                f"the database address must be a JDBC URL for one of: {', '.join(_DIALECTS)}"
            )
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", table):
            raise ValueError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.url = url
        self.table = table
        self.connections = connections
        self._dialect = _DIALECTS[vendor_match[1]]
        self._name = f'"{table}"'
        # stringtype lets PostgreSQL accept text for its JSONB columns.
        self._options = {"url": url, "dbtable": self._name, "stringtype": "unspecified"}

    def append(self, catalogue: DataFrame) -> int:
        """Insert missing rows, creating the table if needed, and return the number inserted.

        The database generates their IDs, as it does for the collectors' own inserts. Rows are deduplicated on
        ``catalogue_id``, so a table must be loaded from only one catalogue.
        """
        return self._transfer(catalogue, "catalogue_id")

    def load(self, catalogue: DataFrame) -> int:
        """Insert rows like ``append`` but preserve their IDs, for a replica that generates no IDs of its own."""
        return self._transfer(catalogue, "id")

    def id_range(self) -> tuple[int, int]:
        """Return the minimum and maximum ID, or ``(0, 0)`` if the table is empty."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(
                f'SELECT MIN("id"), MAX("id") FROM {self._name}'
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ID range, with the columns of ``schemas.CATALOGUE_DUMP``."""
        min_id, max_id = self.id_range()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        reader = self.spark.read.format("jdbc").options(**self._options, fetchsize=1000)
        return reader.options(
            **partition_options, numPartitions=self.connections
        ).load()

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Fetch the rows matching the given distinct ``id`` values, querying only the ranges that contain them."""
        ids, metrics = materialize_with_metrics(
            ids, lowest=F.min("id"), highest=F.max("id")
        )
        if not metrics["rows"]:
            return empty_table(self.spark, CATALOGUE_DUMP)
        range_width = (metrics["highest"] - metrics["lowest"]) // _FETCH_RANGES + 1
        ranges = (
            ids.groupBy(floor_div(F.col("id"), range_width))
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
        predicates = [
            f'"id" BETWEEN {min_id} AND {max_id}' for _, min_id, max_id in ranges
        ]
        df = self.spark.read.jdbc(
            self.url,
            self._name,
            predicates=predicates,
            properties={"fetchsize": "1000"},
        )
        df = df.select(*CATALOGUE_DUMP.names).coalesce(self.connections)
        return small_lookup_join(df, ids, ["id"], "id", "left_semi", metrics["rows"])

    def apply_retention(self, as_of: datetime, retention: timedelta = RETENTION) -> int:
        """Delete rows stored more than ``retention`` before ``as_of`` and return the number deleted."""
        java = self.spark._jvm.java
        cutoff = java.time.OffsetDateTime.parse(
            retention_cutoff(as_of, retention).isoformat()
        ).toInstant()
        with self._connection() as connection:
            statement = connection.prepareStatement(
                f'DELETE FROM {self._name} WHERE "created_at" < ?'
            )
            statement.setTimestamp(1, getattr(java.sql.Timestamp, "from")(cutoff))
            return statement.executeUpdate()

    def _transfer(self, catalogue: DataFrame, key_column: str) -> int:
        """Build the JSON across the cluster, stage batches of about ``ROWS_PER_COMMIT`` per connection, then merge."""
        dump, metrics = materialize_with_metrics(to_dump(catalogue))
        with self._connection() as connection:
            self._ensure_table(connection, key_column)
            if not metrics["rows"]:
                return 0
            with self._staging_table(connection) as staging:
                for df in _split_by_id_range(
                    dump,
                    math.ceil(metrics["rows"] / (ROWS_PER_COMMIT * self.connections)),
                ):
                    writer = (
                        df.repartition(self.connections, "id")
                        .write.format("jdbc")
                        .mode("append")
                    )
                    writer.options(**self._options | {"dbtable": staging}).save()
                inserted = self._merge(connection, staging, key_column)
            self._ensure_indexes(connection)
        log.info("%d rows inserted into %s", inserted, self.table)
        return inserted

    def _value_columns(self) -> str:
        types = self._dialect
        return (
            f'"tweet_id" {types.text} NOT NULL, "tweet_data" {types.json} NOT NULL, '
            f'"machine_data" {types.json} NOT NULL, "created_at" {types.timestamp} DEFAULT CURRENT_TIMESTAMP'
        )

    def _ensure_table(self, connection, key_column: str) -> None:
        """Create the table and unique key column if missing. If two loads race on the same rows, one rolls back."""
        columns = _read_names(
            connection.getMetaData().getColumns(None, None, self.table, None)
        )
        if not columns:
            id_ddl = '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
            _execute(
                connection,
                f"CREATE TABLE {self._name} ({id_ddl}, {self._value_columns()})",
            )
        if key_column not in columns | {"id"}:
            with _transaction(connection):
                _execute(
                    connection,
                    f'ALTER TABLE {self._name} ADD COLUMN "{key_column}" BIGINT',
                )
                _execute(
                    connection, f'ALTER TABLE {self._name} ADD UNIQUE ("{key_column}")'
                )

    def _ensure_indexes(self, connection) -> None:
        """Index the columns that collectors filter on. This is much faster after the initial load than during it."""
        indexed_columns = _read_names(
            connection.getMetaData().getIndexInfo(None, None, self.table, False, True)
        )
        for column in sorted({"tweet_id", "created_at"} - indexed_columns):
            _execute(
                connection,
                f'CREATE INDEX "{self.table}_by_{column}" ON {self._name} ("{column}")',
            )

    @contextmanager
    def _staging_table(self, connection) -> Iterator[str]:
        """Yield a temporary staging table for one load, with an ``arrival`` column that records insertion order."""
        name = f'"staging_{secrets.token_hex(8)}"'
        arrival_ddl = '"arrival" BIGINT GENERATED ALWAYS AS IDENTITY'
        _execute(
            connection,
            f'CREATE TABLE {name} ({arrival_ddl}, "id" BIGINT NOT NULL, {self._value_columns()})',
        )
        try:
            yield name
        finally:
            _execute(connection, f"DROP TABLE {name}")

    def _merge(self, connection, staging: str, key_column: str) -> int:
        """Insert the first staged row for each ID missing from the target table, in a single transaction."""
        id_col = f'{staging}."id"'
        arrival_col = f'{staging}."arrival"'
        duplicate_sql = f'SELECT 1 FROM {staging} other WHERE other."id" = {id_col} AND other."arrival" < {arrival_col}'
        existing_sql = (
            f'SELECT 1 FROM {self._name} known WHERE known."{key_column}" = {id_col}'
        )
        _execute(
            connection,
            f'CREATE INDEX "staged_{secrets.token_hex(8)}" ON {staging} ("id", "arrival")',
        )
        with _transaction(connection):
            _execute(
                connection,
                f"DELETE FROM {staging} WHERE EXISTS ({duplicate_sql}) OR EXISTS ({existing_sql})",
            )
            new_rows_sql = f'SELECT "id", {_VALUE_COLUMNS} FROM {staging}'
            return _execute(
                connection,
                f'INSERT INTO {self._name} ("{key_column}", {_VALUE_COLUMNS}) {new_rows_sql}',
            )

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        # Spark's DriverRegistry also finds JDBC drivers added with --jars.
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            self._dialect.jdbc_class
        )
        with closing(jvm.java.sql.DriverManager.getConnection(self.url)) as connection:
            yield connection


def _split_by_id_range(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split rows into contiguous ID ranges of similar size, materialized in ID order so each reads only its files."""
    if num_ranges == 1:
        return [df]
    sorted_df = materialize(df.repartitionByRange("id").sortWithinPartitions("id"))
    quantiles = F.percentile_approx(
        "id", [i / num_ranges for i in range(1, num_ranges)], 100 * num_ranges
    )
    min_id, split_points, max_id = sorted_df.agg(
        F.min("id"), quantiles, F.max("id")
    ).first()
    bounds = sorted({min_id - 1, *split_points, max_id}) if split_points else []
    return [
        sorted_df.filter(F.col("id").between(lower + 1, upper))
        for lower, upper in pairwise(bounds)
    ]


def _execute(connection, sql: str) -> int:
    with closing(connection.createStatement()) as statement:
        return statement.executeLargeUpdate(sql)


@contextmanager
def _transaction(connection) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)


def _read_names(metadata) -> set[str]:
    names = set()
    while metadata.next():
        names.add(metadata.getString("COLUMN_NAME"))
    return names
