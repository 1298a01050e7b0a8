import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import queries, statements, warc
from feedlake.llm.archive import Archive
from tests.compare import collect_tuples
from tests.llm.corpora import query_duckdb, sort_rows, table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic test data, including a payload and a URL that mimic WARC record headers.
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n" * 3
)
PAGES = [
    *((page_id, f"http://example.org/{page_id}", "é" * 50) for page_id in range(5, 15)),
    (None, None, "é" * 50),
    (20, "http://example.org/\r\nWARC-Refers-To: <urn:page:1:0>", "x" * 99),
    (21, "http://example.org/ü", "x" * 99),
    (22, "http://example.org/", None),
    (23, "http://example.org/", ""),
    *[(-24, "http://example.org/", FAKE_WARC_HEADERS)] * 2,
    (25, "http://example.org/", FAKE_WARC_HEADERS),
    (26, "http://example.org/", "long " * 400_000),
]


def make_archive(spark, records: warc.WarcRecords, path) -> Archive:
    Archive(spark, str(path)).write(records)
    return Archive(spark, str(path))


def test_edge_case_pages_round_trip_with_types_and_digests(
    spark, tmp_path, everything_is_hot
):
    table(spark, PAGES, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    revisits = dict.fromkeys([*range(6, 15), None], 5) | {25: -24}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if page_id in revisits else "response",
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    ]
    actual = collect_tuples(queries.page_archive(spark, str(tmp_path)))
    assert actual == sort_rows((*row, revisits.get(row[0])) for row in expected)


def test_archive_deduplicates_payloads_and_round_trips_through_warc_files(
    spark, tmp_path
):
    first = make_archive(
        spark,
        warc.build_page_records(table(spark, PAGES, PAGE_SCHEMA)),
        tmp_path / "it's first",
    )
    assert first.payloads().count() == 5
    warc.write_files(first.read(), f"{tmp_path}/files")
    second = make_archive(
        spark, warc.read_files(spark, f"{tmp_path}/files"), tmp_path / "second"
    )
    assert collect_tuples(second.read()) == collect_tuples(first.read())


def test_unresolved_revisit_is_kept_with_null_payload(spark, tmp_path):
    template = b"WARC/1.0\r\nWARC-Type: revisit\r\n%bContent-Length: 0\r\n\r\n\r\n\r\n"
    records = sorted(
        [template % b"WARC-Payload-Digest: sha1:ELSEWHERE\r\n", template % b""]
    )
    warc.write_files(
        spark.createDataFrame(zip([*records, None]), "record binary"),
        f"{tmp_path}/files",
    )
    archive = make_archive(
        spark, warc.read_files(spark, f"{tmp_path}/files"), tmp_path / "archive"
    )
    assert collect_tuples(archive.read(), "record", "payload") == [
        (record, None) for record in records
    ]


def test_incorrect_content_length_fails_query(spark, tmp_path, monkeypatch):
    def build_corrupt_head(captured_at: str):
        field = "response\r\nContent-Length: "
        return F.replace(
            page_head(captured_at).cast("string"), F.lit(field), F.lit(f"{field}1")
        ).cast("binary")

    page_head = warc._page_head
    monkeypatch.setattr(warc, "_page_head", build_corrupt_head)
    table(spark, PAGES[:1], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(Exception, match="does not end where its header says"):
        queries.page_archive(spark, str(tmp_path)).collect()


def test_truncated_file_fails_job(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(Exception, match="does not end where its header says"):
        warc.read_files(spark, f"{tmp_path}/cut.warc")


def test_external_records_are_preserved_byte_for_byte(spark, tmp_path):
    def build_record(headers: bytes, block: bytes) -> bytes:
        return b"WARC/1.0\r\n%bcontent-LENGTH:\t%d\r\n\r\n%b\r\n\r\n" % (
            headers,
            len(block),
            block,
        )

    content_type = b"Content-Type: application/http\r\n"
    records = [
        build_record(
            b"WARC-Type: warcinfo\r\nX-Folded: a\r\n b\xff\r\n", b"a: 1\r\n\r\nb: 2"
        ),
        build_record(content_type, b"HTTP/1.0 200 OK\r\n\r\n" + bytes(range(256))),
        build_record(content_type, b"HTTP/1.0 404 Gone\r\n\r\n" + bytes(range(256))),
        build_record(content_type, b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = make_archive(
        spark, warc.read_files(spark, f"{tmp_path}/in.warc.gz"), tmp_path / "archive"
    )
    assert archive.payloads().count() == 3
    assert collect_tuples(archive.read(), "record") == sorted(zip(records))


@pytest.mark.parametrize(
    ("payloads", "problem"),
    [([b"a", b"b"], "different payloads"), ([b"a"], "damaged payload")],
)
def test_digest_mismatch_fails_job(spark, tmp_path, payloads, problem):
    payloads_df = spark.createDataFrame(zip(payloads), "payload binary").withColumn(
        "digest", F.lit("0" * 64)
    )
    headers_df = payloads_df.withColumns({"head": F.lit(b""), "inline": F.lit(True)})
    with pytest.raises(Exception, match=problem):
        make_archive(
            spark, warc.WarcRecords(headers_df, payloads_df), tmp_path
        ).read().collect()


def test_empty_archive_is_readable_but_uncommitted_archive_is_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path)).read()
    assert (
        make_archive(
            spark, warc.build_page_records(table(spark, [], PAGE_SCHEMA)), tmp_path
        )
        .read()
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_tuples(queries.page_archive(spark, sample_dir)) == query_duckdb(
        sample_dir, "pages", statements.PAGE_ARCHIVE
    )
