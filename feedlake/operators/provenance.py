"""Identify the source instance that captured each result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import UNKNOWN, clean_setting, null_if_empty
from feedlake.functions.times import epoch_seconds
from feedlake.operators.skew import small_lookup_join


def instance_name(machine_id: Column, account_name: Column) -> Column:
    """Build the ``machine-account`` name from the two raw settings. Return null if there is no account."""
    machine = F.coalesce(clean_setting(machine_id), F.lit(UNKNOWN))
    return F.concat(machine, F.lit("-"), null_if_empty(clean_setting(account_name)))


def with_provenance(results: DataFrame, collectors: DataFrame) -> DataFrame:
    """Add ``source_instance`` (null if the collector is unknown or has no account) and ``ingested_at``."""
    instance = instance_name(F.col("machine_id"), F.col("account_name")).alias(
        "source_instance"
    )
    joined = small_lookup_join(
        results,
        collectors.select("collector_id", instance),
        ["collector_id"],
        "result_id",
        "left",
    )
    return joined.withColumn("ingested_at", epoch_seconds("received_at"))
