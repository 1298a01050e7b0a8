"""Build WARC records from web pages, and read and write WARC files.

A record is split into a head and a payload. The ``head`` is every byte before the payload: the WARC header plus the
HTTP header, if the block is an HTTP message. ``inline`` is true if the record contains its payload; revisits do not.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import BATCH_BYTES
from feedlake.llm.staging import skew_aware_join, stage

TERMINATOR = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


class WarcRecords(NamedTuple):
    """Records split into ``heads`` (``head, digest, inline``) and ``payloads`` (``digest, payload``).

    Each has one row per record. The payload of a non-inline record may be null.
    """

    heads: DataFrame
    payloads: DataFrame


def digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 in lowercase hex, used as its content address."""
    return F.sha2(payload, 256)


def get_header_field(head: Column | str, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(F.decode(head, "ISO-8859-1"), TERMINATOR, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the ``record`` column and add ``header`` and ``content`` columns.

    The content is the block delimited by ``Content-Length``, without any HTTP header. A length mismatch fails the job.
    """

    def extract_header(data: Column) -> Column:
        return F.substring_index(data.cast("string"), TERMINATOR, 1).cast("binary")

    header, length = F.col("header"), F.col("_length")
    has_valid_length = F.substr(
        "record", F.length(header) + len(TERMINATOR) + length + 1
    ) == F.lit(TERMINATOR.encode())
    error_message = F.concat(
        F.lit("a WARC record does not end where its header says: "),
        F.decode(header, "ISO-8859-1"),
    )
    block = F.when(
        has_valid_length,
        F.substr("record", F.length(header) + len(TERMINATOR) + 1, length),
    )
    is_http = F.lower(get_header_field(header, "Content-Type")).startswith(
        "application/http"
    )
    content_offset = F.when(
        is_http, F.length(extract_header(F.col("content"))) + len(TERMINATOR)
    ).otherwise(0)
    return (
        records.withColumn("header", extract_header(F.col("record")))
        .withColumn(
            "_length", get_header_field(header, "Content-Length").try_cast("int")
        )
        .withColumn("content", block.otherwise(F.raise_error(error_message)))
        .withColumn("content", F.substr("content", content_offset + 1))
        .drop("_length")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_record_id(capture: Column) -> Column:
    page_id = F.coalesce(capture.page_id.cast("string"), F.lit(""))
    return F.concat(
        F.lit("<urn:page:"), page_id, F.lit(":"), F.hex(capture.tag), F.lit(">")
    )


def _page_head(captured_at: str) -> Column:
    def format_field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    is_revisit = ~F.col("inline")
    http_header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        format_field("Content-Length", F.col("size")),
        F.lit(TERMINATOR),
    )
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        format_field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", _build_record_id(F.col("capture"))),
        format_field("WARC-Date", F.lit(captured_at)),
        format_field("WARC-Target-URI", F.coalesce(escaped_url, F.lit("about:blank"))),
        format_field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        format_field("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_field(
            "WARC-Refers-To", F.when(is_revisit, _build_record_id(F.col("first")))
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        format_field(
            "Content-Length",
            F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        ),
    )
    return F.concat(warc_header, F.lit(TERMINATOR), http_header).cast("binary")


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> WarcRecords:
    """Build one record per row of ``pages`` (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the
    response and the others become revisits of it. Deduplication shuffles digests, never payloads.

    Null HTML becomes an empty payload, and HTML is never truncated. A null URL becomes ``about:blank``, and line breaks
    in URLs are escaped. Null ids sort last. Rows tied for the smallest id, such as duplicates, all become responses.
    Other columns are ignored. Empty input gives no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest(payload).alias("digest")
    )
    capture = F.struct(
        F.isnull("page_id").alias("unnamed"),
        "page_id",
        F.xxhash64("url", "digest").alias("tag"),
    )
    size = F.length("payload").alias("size")
    captures = stage(
        hashed_pages.select(capture.alias("capture"), "url", "digest", size)
    ).rows
    by_digest = captures.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    first_captures = by_digest.agg(
        F.min("capture").alias("first"), F.count("*").alias("uses")
    ).filter(F.col("uses") > 1)
    is_inline = F.isnull("first") | F.col("first.page_id").eqNullSafe(
        F.col("capture.page_id")
    )
    classified = skew_aware_join(
        captures, stage(first_captures), "digest", "capture", "left"
    ).withColumn("inline", is_inline)
    heads = classified.select(_page_head(captured_at).alias("head"), "digest", "inline")
    return WarcRecords(heads, hashed_pages.select("digest", "payload"))


def _split_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    terminator = TERMINATOR.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError(f"not the header of a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError(
                f"a WARC record does not end where its header says: {header[:200]!r}"
            )
        offset = (
            block.index(terminator) + len(terminator)
            if _HTTP_CONTENT_TYPE.search(header) and terminator in block
            else 0
        )
        yield {"head": header + block[:offset], "payload": block[offset:]}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        stream = io.BytesIO(content)
        for record in _split_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            buffer.append(record)
            buffered_bytes += sum(map(len, record.values()))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def read_files(spark: SparkSession, path: str) -> WarcRecords:
    """Read records from plain or gzipped WARC files.

    A revisit resolves to the content address of the record that declares the same ``WARC-Payload-Digest``, regardless
    of algorithm. If these files contain no match, it keeps its declared digest verbatim and is archived without a
    payload. Each file is loaded whole by one task and must be under 2 GB on disk. A malformed record fails the job
    with an error that includes its header.
    """
    contents = spark.read.format("binaryFile").load(path).select("content")
    is_revisit = get_header_field("head", "WARC-Type").eqNullSafe("revisit") & (
        F.length("payload") == 0
    )
    records = contents.mapInArrow(_parse_files, "head binary, payload binary")
    records = records.withColumns({"digest": digest("payload"), "inline": ~is_revisit})
    declared_digest = F.coalesce(
        get_header_field("head", "WARC-Payload-Digest"),
        F.concat(F.lit("unstated:"), digest("head")),
    )
    heads = stage(
        records.select("head", "digest", "inline", declared_digest.alias("stated"))
    ).rows

    digest_lookup = stage(
        heads.filter("inline").groupBy("stated").agg(F.min("digest").alias("address"))
    )
    revisits = skew_aware_join(
        heads.filter(~F.col("inline")), digest_lookup, "stated", "head", "left"
    )
    revisits = revisits.select(
        "head", F.coalesce("address", "stated").alias("digest"), "inline"
    )
    payloads = records.filter("inline").select("digest", "payload")
    return WarcRecords(
        heads.filter("inline").drop("stated").unionByName(revisits),
        payloads.unionByName(revisits.select("digest"), allowMissingColumns=True),
    )


def write_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the binary ``record`` column to a new directory as standard WARC files, one per task, skipping nulls."""
    without_terminator = F.substring(
        "record", 1, F.length("record") - len(TERMINATOR)
    ).cast("string")
    records.filter(F.isnotnull("record")).select(without_terminator).write.text(
        path, compression=compression, lineSep=TERMINATOR
    )
