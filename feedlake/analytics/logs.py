"""Parse raw collector log lines into records, polling cycles and fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import record
from feedlake.functions.text import null_if_empty, or_blank
from feedlake.operators.sequences import Ordering, as_of_join, with_running
from feedlake.sources.scratch import materialize

# Header line of a log record: timestamp, logger, level and message, separated by " - ".
HEADER = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]+ - (?:DEBUG|INFO|WARNING|ERROR|CRITICAL) - "

# Prefixes and patterns of the messages that a collector logs during a polling cycle.
CYCLE_START = "Fetching timeline"
DETAIL_START = "Fetching detail for "
REQUEST_START = "Request "
STATUS = r"\| status=(\d{3})"
INSERT = "Inserted "
LOST_INSERT = "Error adding entries"
REQUEST = r"\ARequest [A-Z]+ \S*/(\w+) \| status=(\d{3}) duration=(\d+(?:\.\d+)?)s size=(\d+(?:\.\d+)?)kB"
COUNTERS = {
    "parsed": r"\AParsed (\d{1,9}) tweets",
    "inserted": r"\AInserted (\d{1,9}) entries",
    "fetched": r"\ADetails done: (\d{1,9}) fetched, \d{1,9} skipped",
    "skipped": r"\ADetails done: \d{1,9} fetched, (\d{1,9}) skipped",
}


def _file_ordering() -> Ordering:
    return Ordering.by_number(["run_id"], F.col("line_no"))


def _parse_lines(service_log: DataFrame) -> DataFrame:
    """Add ``logged_at``, parsed from header lines and null for all other lines."""
    line = or_blank(F.col("line"))
    timestamp_str = F.when(
        line.rlike(HEADER), F.concat(F.substring(line, 1, 23), F.lit("Z"))
    )
    logged_at = F.try_to_timestamp(timestamp_str, F.lit("yyyy-MM-dd HH:mm:ss,SSSX"))
    return service_log.withColumns({"line": line, "logged_at": logged_at})


def _header_fields(line: Column) -> dict[str, Column]:
    tokens = F.split(line, " ", 8)
    return {
        "logger": F.get(tokens, 3),
        "level": F.get(tokens, 5),
        "message": F.get(tokens, 7),
    }


def assign_lines(service_log: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``record_no``, their header's line number (null before a file's first record)."""
    header_line_no = F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    lines = (
        _parse_lines(service_log)
        .select("run_id", "line_no", "line", "logged_at")
        .distinct()
    )
    return with_running(lines, _file_ordering(), "record_no", F.max, header_line_no)


def orphan_lines(assigned_lines: DataFrame) -> DataFrame:
    """Return the lines from ``assign_lines`` that belong to no record, e.g. after log rotation mid-traceback."""
    return assigned_lines.filter(F.col("record_no").isNull()).select(
        "run_id", "line_no", "line"
    )


def parse_records(assigned_lines: DataFrame) -> DataFrame:
    """Parse ``assign_lines`` output into typed records, with continuation lines such as tracebacks in ``trace``."""
    is_header = F.col("logged_at").isNotNull()
    grouped = (
        assigned_lines.filter(F.col("record_no").isNotNull())
        .groupBy("run_id", "record_no")
        .agg(
            F.max("logged_at").alias("logged_at"),
            F.max(F.when(is_header, F.col("line"))).alias("header"),
            F.collect_list(
                F.when(~is_header, record(line_no=F.col("line_no"), line=F.col("line")))
            ).alias("rest"),
        )
    )
    return grouped.select(
        "run_id",
        F.col("record_no").alias("line_no"),
        "logged_at",
        *(value.alias(name) for name, value in _header_fields(F.col("header")).items()),
        F.when(
            F.size("rest") > 0, F.array_join(F.sort_array("rest")["line"], "\n")
        ).alias("trace"),
    )


def cycles(service_log: DataFrame) -> DataFrame:
    """Sum the counters per polling cycle. ``lost_inserts`` counts batches dropped after a failed insert."""
    message = F.col("message")
    counters = {
        name: null_if_empty(F.regexp_extract(message, pattern, 1))
        for name, pattern in COUNTERS.items()
    }
    counters |= {
        "lost_inserts": message.startswith(LOST_INSERT),
        "errors": F.col("level") == "ERROR",
    }
    header = F.when(F.col("logged_at").isNotNull(), F.col("line"))
    events = (
        _parse_lines(service_log)
        .withColumns(_header_fields(header))
        .select(
            "run_id",
            "line_no",
            F.when(message.startswith(CYCLE_START), F.col("logged_at")).alias(
                "started_at"
            ),
            *(
                F.coalesce(value.cast("long"), F.lit(0)).alias(name)
                for name, value in counters.items()
            ),
        )
        .distinct()
    )
    start_line_no = F.when(F.col("started_at").isNotNull(), F.col("line_no"))
    return (
        with_running(events, _file_ordering(), "cycle_no", F.max, start_line_no)
        .filter(F.col("cycle_no").isNotNull())
        .groupBy("run_id", F.col("cycle_no").alias("line_no"))
        .agg(
            F.max("started_at").alias("started_at"),
            *(F.sum(name).alias(name) for name in counters),
        )
    )


def _fetches(service_log: DataFrame) -> DataFrame:
    message = F.col("message")
    line_no = F.col("line_no")
    kind = F.col("kind")
    headers = (
        _parse_lines(service_log)
        .filter(F.isnotnull("logged_at"))
        .withColumns(_header_fields(F.col("line")))
    )
    start_prefixes = {"timeline": CYCLE_START, "detail": DETAIL_START}
    prefixes = start_prefixes | {
        "request": REQUEST_START,
        "stored": INSERT,
        "insert_lost": LOST_INSERT,
    }
    events = headers.withColumn(
        "kind",
        F.coalesce(
            *(F.when(message.startswith(prefixes[name]), name) for name in prefixes)
        ),
    )
    events = events.filter(kind.isNotNull()).select(
        *("run_id", "line_no", "collector_id", "kind"),
        F.col("logged_at").alias("started_at"),
        F.when(
            kind == "detail",
            null_if_empty(F.substr(message, F.lit(len(DETAIL_START) + 1))),
        ).alias("focal_id"),
        F.regexp_extract(message, STATUS, 1).try_cast("int").alias("status"),
    )
    fetch_events = with_running(
        events.distinct(),
        _file_ordering(),
        "fetch_no",
        F.max,
        F.when(kind.isin(*start_prefixes), line_no),
    )

    last_status = F.max_by("status", F.when(kind == "request", line_no))
    outcome = (
        F.when(F.bool_or(kind == "insert_lost"), "insert_lost")
        .when(F.bool_or(kind == "stored"), "stored")
        .when(~F.bool_or(kind == "request"), "unfinished")
        .when(last_status < 400, "nothing_stored")
        .otherwise("request_failed")
    )
    first_line_cols = (
        F.min_by(name, line_no).alias(name)
        for name in ("collector_id", "kind", "started_at", "focal_id")
    )
    return (
        fetch_events.filter(F.isnotnull("fetch_no"))
        .groupBy("run_id", "fetch_no")
        .agg(
            *first_line_cols, last_status.alias("last_status"), outcome.alias("outcome")
        )
        .withColumnRenamed("fetch_no", "line_no")
    )


def fetch_outcomes(service_log: DataFrame) -> DataFrame:
    """Return the outcome of each timeline or detail fetch. A fetch spans the lines up to the next fetch in its file.

    ``outcome`` is the first match among ``insert_lost``, ``stored``, ``unfinished`` (no request was made),
    ``nothing_stored`` (the last request succeeded) and ``request_failed``. For outcomes other than ``stored``,
    ``recovered_at`` is the start of the next ``stored`` fetch of the same collector's timeline or of the same post.
    """
    fetches = materialize(_fetches(service_log))
    is_stored = F.col("outcome") == "stored"
    target_id = F.when(
        F.col("kind") == "timeline", F.col("collector_id").cast("string")
    ).otherwise(F.col("focal_id"))
    keyed = fetches.withColumn("subject", F.concat("kind", F.lit(" "), target_id))
    failed = keyed.filter(~is_stored).withColumn(
        "after", F.timestamp_micros(F.unix_micros("started_at") + 1)
    )
    stored = keyed.filter(is_stored).select("subject", "started_at").distinct()
    joined = as_of_join(failed, stored, "subject", "after", "started_at", forward=True)
    failed_with_recovery = joined.select(
        *fetches.columns, F.col("nearest.started_at").alias("recovered_at")
    )
    return failed_with_recovery.unionByName(
        fetches.filter(is_stored), allowMissingColumns=True
    )


def logged_requests(service_log: DataFrame) -> DataFrame:
    """Extract the endpoint, status, duration and size of each logged response, for deployments with no request log."""
    lines = _parse_lines(
        service_log.filter(F.col("line").contains(" - Request ")).distinct()
    )
    message = _header_fields(F.col("line"))["message"]
    field_types = {
        "endpoint": "string",
        "status_code": "int",
        "duration_s": "double",
        "size_kb": "double",
    }
    values = (
        F.regexp_extract(message, REQUEST, group)
        for group in range(1, len(field_types) + 1)
    )
    return lines.filter(F.col("logged_at").isNotNull() & message.rlike(REQUEST)).select(
        "run_id",
        "line_no",
        "collector_id",
        "logged_at",
        *(
            value.try_cast(field_types[name]).alias(name)
            for name, value in zip(field_types, values, strict=True)
        ),
    )
