"""Read directories of incoming files as streams, and replay stored tables as streams for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.session import allow_duplicate_json_keys
from feedlake.sources import files
from feedlake.sources.captures import ENVELOPE_OPTIONS
from feedlake.sources.scratch import scratch_path
from feedlake.sources.tables import find_stored_catalogue

DOCUMENTS_PER_FILE = 1000


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from a folder recursively, using a schema from ``schemas.TABLES``.

    The folder may also be a stored catalogue, which identifies each consumer by its query's ``checkpoint``. See
    ``DayTable.follow``, which can also wait for a catalogue that has not been written to yet.
    """
    allow_duplicate_json_keys(spark)
    if catalogue := find_stored_catalogue(spark, folder, table):
        if not checkpoint:
            raise ValueError(
                f"following the catalogue at {folder} takes the checkpoint folder of the query"
            )
        return catalogue.follow(checkpoint, files_per_batch).select(
            *schemas.CATALOGUE.names
        )
    reader = (
        spark.readStream.format(file_format)
        .schema(schemas.TABLES[table])
        .options(**ENVELOPE_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, recursiveFileLookup=True)


def write_stream_input(documents: DataFrame, folder: str) -> None:
    """Append documents to a stream's input folder, using small files to parallelize parsing across all cores.

    A period's documents are usually concentrated in a few scan partitions, and readers can't split a Parquet row group.
    """
    documents.write.mode("append").option(
        "maxRecordsPerFile", DOCUMENTS_PER_FILE
    ).parquet(folder)


def replay(
    spark: SparkSession, path: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored Parquet table as a stream of about ``num_batches`` micro-batches, in no particular order.

    A folder with enough files is streamed in place. Any other input is first split into files in the scratch directory.
    """
    target_file_count = num_batches * max(spark.sparkContext.defaultParallelism // 2, 1)
    if len(files.find(spark, path, "*.parquet")) < num_batches:
        catalogue = find_stored_catalogue(spark, path, table)
        df = (
            catalogue.read()
            if catalogue
            else spark.read.schema(schemas.TABLES[table]).parquet(path)
        )
        path = scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / target_file_count)
        ).parquet(path)
    return read_stream(
        spark,
        path,
        table,
        math.ceil(len(files.find(spark, path, "*.parquet")) / num_batches),
    )
