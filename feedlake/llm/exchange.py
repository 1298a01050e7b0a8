"""Shuffle large numbers of small records between Arrow tasks as compressed blocks instead of individual rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.skew import get_shuffle_partitions

# Maximum number of blocks per buffer, regardless of corpus size. More buckets require additional shuffle rounds.
FAN_OUT = 1024
BUFFER_BYTES = 16 << 20

ODD_MULTIPLIER = 0x9E3779B97F4A7C15

_BUCKETS_PER_TASK = 16
_SHUFFLE_BLOCK_SCHEMA = "address long, parcel binary"

# Records that can go to any bucket are assigned in runs of this length, because adjacent records compress well.
_FREE_RUN = 64

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, pa.Table]]]
Combiner = Callable[[pa.Table], tuple[np.ndarray, pa.Table]]


class Step(NamedTuple):
    """A shuffle step that hashes records into at least ``buckets`` buckets and calls ``consume`` on each complete one.

    ``consume`` returns keys and records for the next step, or a result table in the last step. Before every shuffle,
    the optional ``combine`` can update a buffer's records and flag those that no longer need to be co-located by key.
    Flagged records are distributed evenly, which prevents a hot key from overloading one bucket.
    """

    consume: Callable[[pa.Table], pa.Table | tuple[np.ndarray, pa.Table]]
    buckets: int
    combine: Combiner | None = None


def _buffer_tables(
    tables: Iterable[pa.Table], min_bytes: float = BUFFER_BYTES
) -> Iterator[pa.Table]:
    buffered, size = [], 0
    for table in tables:
        buffered.append(table)
        if (size := size + table.get_total_buffer_size()) >= min_bytes:
            yield pa.concat_tables(buffered).combine_chunks()
            buffered, size = [], 0
    if any(buffered):
        yield pa.concat_tables(buffered).combine_chunks()


def _serialize_blocks(
    table: pa.Table, span: int, num_buckets: int, combine: Combiner | None
) -> pa.RecordBatch:
    """Serialize one compressed block per non-empty address. An address covers ``span`` consecutive buckets."""
    bucket_ids = table["_bucket"].to_numpy().copy()
    records = table.drop_columns("_bucket")
    if combine:
        can_rebalance, records = combine(records)
        first_bucket = bucket_ids[0] - bucket_ids[0] % (span * FAN_OUT)
        bucket_offsets = bucket_ids.sum() + np.arange(
            can_rebalance.sum()
        ) // _FREE_RUN * (span + (span > 1))
        bucket_ids[can_rebalance] = first_bucket + bucket_offsets % min(
            span * FAN_OUT, num_buckets - first_bucket
        )
    sort_indices = np.argsort(
        (bucket_ids // span % FAN_OUT).astype(np.uint16), kind="stable"
    )
    records = (
        records.append_column("_bucket", pa.array(bucket_ids)) if span > 1 else records
    ).take(sort_indices)
    addresses = bucket_ids[sort_indices] // span
    block_starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, end in pairwise([*block_starts, len(addresses)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.slice(start, end - start))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"address": addresses[block_starts], "parcel": pa.array(blocks, pa.binary())}
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: float
) -> Iterator[pa.Table]:
    """Deserialize sorted blocks into one table per address, flushing early whenever ``min_bytes`` are buffered."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    blocks = (
        pair
        for batch in batches
        for pair in zip(batch["address"].to_pylist(), batch["parcel"], strict=True)
    )
    for _, group in groupby(blocks, itemgetter(0)):
        tables = (
            pa.ipc.open_stream(block.as_buffer(), options=options).read_all()
            for _, block in group
        )
        yield from _buffer_tables(tables, min_bytes)


def _shuffle_records(rows: DataFrame, produce: Producer, step: Step) -> DataFrame:
    """Shuffle the produced records as blocks, so that each partition holds complete buckets in sorted order."""
    num_buckets = max(step.buckets, get_shuffle_partitions(rows))
    combine = step.combine
    num_partitions, span = (
        max(get_shuffle_partitions(rows), num_buckets // _BUCKETS_PER_TASK),
        1,
    )
    while span * FAN_OUT < num_buckets:
        span *= FAN_OUT

    def assign_buckets(keys: np.ndarray, records: pa.Table) -> pa.Table:
        hashes = keys.view(np.uint64) * ODD_MULTIPLIER >> 24
        return records.append_column(
            "_bucket", pa.array(hashes.view(np.int64) % num_buckets)
        )

    def write_blocks(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_blocks(table, span, num_buckets, combine)
            for table in _buffer_tables(
                assign_buckets(*pair) for pair in produce(batches)
            )
        )

    def split_blocks(
        batches: Iterator[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_blocks(table, span, num_buckets, combine)
            for table in _deserialize_blocks(batches, BUFFER_BYTES)
        )

    def repartition_blocks(blocks: DataFrame, span: int) -> DataFrame:
        salted_bucket = F.col("address") * span + F.pmod(F.crc32("parcel"), F.lit(span))
        partition_id = (
            F.pmod(salted_bucket, F.lit(num_buckets)) * num_partitions / num_buckets
        )
        return blocks.repartitionById(
            num_partitions, partition_id.cast("int")
        ).sortWithinPartitions("address")

    blocks = rows.mapInArrow(partial(write_blocks, span=span), _SHUFFLE_BLOCK_SCHEMA)
    while span > 1:
        blocks = repartition_blocks(blocks, span).mapInArrow(
            partial(split_blocks, span=span // FAN_OUT), _SHUFFLE_BLOCK_SCHEMA
        )
        span //= FAN_OUT
    return repartition_blocks(blocks, span)


def _consume_buckets(batches: Iterator[pa.RecordBatch], step: Step) -> Iterator:
    return map(step.consume, _deserialize_blocks(batches, math.inf))


def exchange(
    rows: DataFrame, produce: Producer, *steps: Step, schema: str
) -> DataFrame:
    """Hash-partition records by key once per step and return the last step's output with the given ``schema``.

    ``produce`` converts a task's batches of ``rows`` into pairs of 64-bit keys and record tables. Each step runs in
    the same Python process that serializes its output for the next step.
    """
    for step in steps:
        rows, produce = _shuffle_records(rows, produce, step), partial(
            _consume_buckets, step=step
        )
    return rows.mapInArrow(
        lambda batches: (
            batch for table in produce(batches) for batch in table.to_batches()
        ),
        schema,
    )
