"""Read and write captured JSON: response envelopes, and raw documents stored one per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.times import ISO_MICROS
from feedlake.schemas import RESPONSES
from feedlake.session import allow_duplicate_json_keys

# By default Spark truncates timestamps to milliseconds, rejects very long bodies and reads malformed records as nulls.
ENVELOPE_OPTIONS = {
    "timestampFormat": ISO_MICROS,
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


def write_responses(responses: DataFrame, path: str) -> None:
    """Write responses to a new directory of JSON Lines files, one envelope per line, with the body as a string."""
    responses.select(*RESPONSES.names).write.options(**ENVELOPE_OPTIONS).json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_responses``. Bodies are not validated, but a malformed envelope fails the job."""
    allow_duplicate_json_keys(spark)
    return spark.read.schema(RESPONSES).options(**ENVELOPE_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file in a directory as one ``(file_name, saved_at, body)`` row, even if it is multiline."""
    allow_duplicate_json_keys(spark)
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("body"),
    )


def read_saved_pages(spark: SparkSession, path: str, source_instance: str) -> DataFrame:
    """Read raw timeline pages, such as those saved from a browser, as responses. IDs are hashes of the file names."""
    return read_documents(spark, path).select(
        F.xxhash64("file_name").alias("response_id"),
        F.lit("timeline").alias("kind"),
        F.lit(source_instance).alias("source_instance"),
        F.col("saved_at").alias("received_at"),
        F.lit(None).cast("string").alias("focal_id"),
        "body",
    )
