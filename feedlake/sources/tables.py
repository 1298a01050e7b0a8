"""Parquet tables, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.session import allow_duplicate_json_keys
from feedlake.sources.catalogue import Catalogue

_DOCUMENT_TABLES = ("responses", "post_results", "saved_entries")


def spread(documents: DataFrame) -> DataFrame:
    """Repartition documents for parallel parsing if the scan would use fewer than half of the cores."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores)
        if 2 * documents.rdd.getNumPartitions() < cores
        else documents
    )


def find_stored_catalogue(
    spark: SparkSession, path: str, table: str
) -> Catalogue | None:
    """Return the catalogue at ``path``, if any. Its raw files also contain expired rows and compacted copies."""
    catalogue = Catalogue(spark, path)
    return catalogue if table == "catalogue" and catalogue.commits.exists() else None


def read_parquet(
    spark: SparkSession, path: str, table: str, hours: set[int] | None = None
) -> DataFrame:
    """Read the Parquet file, directory or stored catalogue at ``path`` using a schema from ``schemas.TABLES``.

    For a stored catalogue, pass ``hours`` to prune the scan.
    """
    allow_duplicate_json_keys(spark)
    catalogue = find_stored_catalogue(spark, path, table)
    df = (
        catalogue.read(hours)
        if catalogue
        else spark.read.schema(schemas.TABLES[table]).parquet(path)
    )
    df = df.select(*schemas.TABLES[table].names)
    return spread(df) if table in _DOCUMENT_TABLES else df


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{table}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve the catalogue table to a stored catalogue in or at ``data_dir``; otherwise return ``table_path``."""
    catalogue_paths = (
        path
        for path in (f"{data_dir}/{table}", data_dir)
        if find_stored_catalogue(spark, path, table)
    )
    return next(catalogue_paths, table_path(data_dir, table))


def read_table(
    spark: SparkSession, data_dir: str, table: str, hours: set[int] | None = None
) -> DataFrame:
    """Read a table from a data directory or store using ``read_parquet``."""
    return read_parquet(spark, resolve_table_path(spark, data_dir, table), table, hours)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a Parquet directory that must not already exist, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def split_by_time(rows: DataFrame, time_col: str, periods: int) -> list[DataFrame]:
    """Split rows into consecutive periods of similar row count for a chunked backfill. ``time_col`` can't be null."""
    epoch_micros = F.unix_micros(time_col)
    bounds = (
        rows.agg(
            F.percentile_approx(
                epoch_micros, [n / periods for n in range(1, periods + 1)]
            )
        ).first()[0]
        or []
    )
    period_index = sum(
        ((epoch_micros > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    return [rows.filter(period_index == index) for index in range(periods)]
