"""A content-addressed web archive that deduplicates payloads by SHA-256 and stores record headers verbatim."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import warc
from feedlake.llm.staging import skew_aware_join, shuffle_cleanup, stage
from feedlake.operators import skew
from feedlake.sources import files


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat(F.lit(message), "digest"))
    )


class Archive:
    """A directory containing the Parquet tables ``heads`` and ``payloads``.

    Payloads are bucketed by digest, so they are shuffled once on write and reads shuffle only the headers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping an external table keeps its files."""
        name = f"archive_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def write(self, records: warc.WarcRecords) -> None:
        """Write records to a new archive, which becomes readable only after the write completes.

        Payloads are deduplicated map-side, so a hot digest does not skew the shuffle. Payloads with the same digest
        must also match on an independent checksum, or the write fails. Duplicate records are preserved, and empty
        input produces an empty archive.
        """
        num_buckets = min(
            skew.get_shuffle_partitions(records.heads), self._most_buckets()
        )
        checksum = F.when(F.isnotnull("payload"), F.xxhash64("payload"))
        checksums_match = F.min(checksum).eqNullSafe(F.max(checksum))
        payload = _value_or_raise(
            F.first("payload", ignorenulls=True),
            checksums_match,
            "different payloads have the digest ",
        )
        deduplicated = records.payloads.groupBy("digest").agg(
            payload.alias("payload"), F.count("*").alias("uses")
        )
        with shuffle_cleanup(self.spark), self._table_name() as name:
            records.heads.select("head", "digest", "inline").write.parquet(
                f"{self.path}/heads", compression="zstd"
            )
            writer = deduplicated.write.bucketBy(num_buckets, "digest").sortBy("digest")
            writer.saveAsTable(
                name, "parquet", path=f"{self.path}/payloads", compression="zstd"
            )
        files.write_text(self.spark, f"{self.path}/_buckets", str(num_buckets))

    def _most_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def payloads(self) -> DataFrame:
        """Return ``(digest, payload, uses)``: each distinct payload and the number of records that reference it."""
        if not (num_buckets := files.read_text(self.spark, f"{self.path}/_buckets")):
            raise FileNotFoundError(f"there is no complete archive at {self.path}")
        location = f"{self.path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (digest STRING, payload BINARY, uses BIGINT) USING parquet "
                f"CLUSTERED BY (digest) INTO {int(num_buckets)} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def read(self) -> DataFrame:
        """Reconstruct each ``record`` byte for byte, along with its ``head``, full ``payload`` and ``digest``.

        A revisit record resolves to the payload it references, or null if that was never archived. Digests are
        verified on read, and a missing or corrupt payload fails the job. Headers with a hot digest use a salted join
        instead of the bucketed join.
        """
        payloads = self.payloads()
        heads = self.spark.read.schema(
            "head binary, digest string, inline boolean"
        ).parquet(f"{self.path}/heads")
        hot_payloads = payloads.filter(F.col("uses") > skew.TASK_ROWS)
        hot_digests = stage(
            hot_payloads.select("digest", F.lit(True).alias("is_common"))
        )
        flagged = skew_aware_join(heads, hot_digests, "digest", "head", "left")
        joined = flagged.filter(F.isnull("is_common")).join(
            payloads.hint("merge"), "digest", "left"
        )
        if hot_digests.count:
            joined = joined.unionByName(
                skew.lookup_join(
                    flagged.filter("is_common"), hot_payloads, ["digest"], "head"
                )
            )

        is_unresolved_revisit = (
            ~F.col("inline") & F.isnotnull("uses") & F.isnull("payload")
        )
        is_valid = is_unresolved_revisit | (warc.digest("payload") == F.col("digest"))
        verified = joined.withColumn(
            "payload",
            _value_or_raise(F.col("payload"), is_valid, "missing or damaged payload "),
        )
        block = F.when(F.col("inline"), F.col("payload")).otherwise(F.lit(b""))
        record = F.concat("head", block, F.lit(warc.TERMINATOR.encode()))
        return verified.select(record.alias("record"), "head", "payload", "digest")
