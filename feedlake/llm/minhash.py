"""Character shingling and MinHash LSH banding for lines, using built-in DataFrame functions."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, or_empty

# Lines are sliced as UTF-32 for constant-time character access. Indexing into a string requires a scan.
_CHAR_BYTES = 4

# Expected number of hashes per signature slot, which leaves under 1% of the slots empty.
_HASHES_PER_SLOT = 5

# A sample is packed into one long. From the high bits: distance from the slot, hashing round, rank within the round.
_TURN_BITS, _TIME_BITS = 14, 44

# A line is considered repetitive if a substring of this length from its second half also occurs earlier.
_PROBE_BYTES = 16

# A sketch stores the low four bits of each slot's digest, packing this many slots into each long.
_SKETCH_SLOTS = 16
_LOWEST_BITS = 0x1111_1111_1111_1111


def _bitwise_or(a: Column, b: Column) -> Column:
    return a.bitwiseOR(b)


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose shingles of ``shingle_chars`` characters have a Jaccard similarity of at least ``percent``.

    A shorter line is a single shingle. Lines with similarity s share one of the ``bands`` with probability
    ``1 - (1 - s ** band_rows) ** bands``: by default 98.5% at the threshold, 99.7% at 0.85 and 99.98% at 0.9.

    Long lines can also share a band by chance, so a pair is verified only if its signatures match in at least
    ``least_agreement`` times the number of slots expected at the threshold. With the defaults, this filter's false
    negative rate is below one in a million. At 0, every pair that shares a band is verified.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4
    least_agreement: float = 0.5

    def _starts(self, encoded: Column) -> Column:
        last_start = F.greatest(
            F.length(encoded) - _CHAR_BYTES * self.shingle_chars + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, F.lit(_CHAR_BYTES * self.shingle_chars))

    def shingles(self, line: Column | str) -> Column:
        """Return the line's distinct shingles as 64-bit hashes."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded),
                lambda start: F.xxhash64(self._shingle(encoded, start)),
            )

        return F.array_distinct(or_empty(let(F.encode(line, "UTF-32"), hash_shingles)))

    def alike(self, a: Column, b: Column) -> Column:
        """Apply the exact Jaccard test to two sets of ``shingles``, short-circuiting if their sizes differ too much."""
        size_filter = 100 * F.least(F.size(a), F.size(b)) >= self.percent * F.greatest(
            F.size(a), F.size(b)
        )
        overlap = F.size(a) - F.size(F.array_except(a, b))
        return size_filter & (
            (100 + self.percent) * overlap.cast("long")
            >= self.percent * (F.size(a) + F.size(b))
        )

    def alike_pairs(
        self, a: DataFrame, b: DataFrame, keys: list[Column], is_candidate: Column
    ) -> DataFrame:
        """Join the DataFrames aliased ``a`` and ``b`` on ``keys``, keeping candidate pairs with a similar ``line``.

        Shingle sets are expensive and eight times as large as the text, so only lines in a candidate pair get one.
        """

        def with_shingle_sets(df: DataFrame, other: DataFrame, side: str) -> DataFrame:
            candidates = df.join(
                other.hint("merge"), [*keys, is_candidate], "left_semi"
            )
            return (
                candidates.withColumn("set", self.shingles("line"))
                .hint("merge")
                .alias(side)
            )

        is_similar = F.when(is_candidate, self.alike(F.col("a.set"), F.col("b.set")))
        return with_shingle_sets(a, b, "a").join(
            with_shingle_sets(b, a, "b"), [*keys, is_similar]
        )

    def _set_size(self, line: Column) -> Column:
        """Estimate a line's distinct shingle count, counting exactly only if repetition is detected."""

        def slice_bytes(start: Column | int, length: Column | int) -> Column:
            return F.substring(line.cast("binary"), start, length).cast("string")

        def repeats_at(fraction: float) -> Column:
            start = (F.octet_length(line) * fraction).cast("int")
            return slice_bytes(1, start + _PROBE_BYTES - 2).contains(
                slice_bytes(start, _PROBE_BYTES)
            )

        shingle_count = F.greatest(F.length(line) - self.shingle_chars + 1, F.lit(1))
        is_repetitive = (F.octet_length(line) > 4 * _PROBE_BYTES) & (
            repeats_at(0.5) | repeats_at(0.75)
        )
        return F.when(is_repetitive, F.size(self.shingles(line))).otherwise(
            shingle_count
        )

    def _digest_bits(self) -> int:
        return 63 // self.band_rows

    def _digest(self, value: Column, row: int = 0) -> Column:
        return F.shiftrightunsigned(value, row * self._digest_bits()).bitwiseAND(
            (1 << self._digest_bits()) - 1
        )

    def _throws(self, lines: DataFrame) -> DataFrame:
        """Emit one hash (``luck``) per shingle and round (``turn``). The first round uses the shingle's own hash."""
        num_rounds = (
            self.bands
            * self.band_rows
            * _HASHES_PER_SLOT
            / self._set_size(F.col("line"))
        )
        shingle_hash = F.xxhash64(self._shingle(F.col("encoded"), F.col("start")))
        round_index = F.col("turn")
        round_hash = F.when(
            round_index > 0, F.xxhash64(shingle_hash.bitwiseXOR(round_index))
        ).otherwise(shingle_hash)
        # The optimizer cannot fold this to 0, which stops it from inlining the hashing into the downstream filter.
        opaque_zero = F.shiftright(F.spark_partition_id(), 31)
        return (
            lines.withColumn("encoded", F.encode("line", "UTF-32"))
            .withColumn("deadline", (num_rounds * 2.0**_TIME_BITS).cast("long"))
            .withColumn(
                "turn",
                F.explode_outer(
                    F.sequence(F.lit(0), F.shiftright("deadline", _TIME_BITS))
                ),
            )
            .withColumn("start", F.explode_outer(self._starts(F.col("encoded"))))
            .withColumn("luck", round_hash.bitwiseXOR(opaque_zero))
        )

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` in distinct ``lines`` with a ``signature``: one long of packed slot digests per band.

        Uses one-permutation MinHash, as in Dahlgaard, Knudsen and Thorup's "Fast similarity sketching": a hash assigns
        each shingle a slot and a rank (``time``), and each slot keeps its minimum rank, or a neighbour's if empty. This
        costs one hash per shingle instead of one per shingle and slot. Short lines are hashed in several rounds to fill
        their slots; for long lines, ranks too high to be the minimum are dropped before aggregation. Everything runs in
        generated code, and needs no shuffle if ``lines`` is partitioned by its other columns.
        """
        keys = lines.drop("line").columns
        samples = self._throws(lines)
        rank = F.shiftleft("turn", _TIME_BITS).bitwiseOR(
            F.shiftrightunsigned("luck", 64 - _TIME_BITS)
        )
        band = F.col("luck").bitwiseAND(0x3FF) % self.bands
        row = F.shiftright("luck", 10).bitwiseAND(0x3FF) % self.band_rows
        filtered = samples.filter((rank < F.col("deadline")) | (F.col("start") == 1))
        filtered = filtered.select(
            *keys, rank.alias("time"), band.alias("band"), row.alias("row")
        )

        def aggregate_slot(index: int) -> Column:
            distance = F.shiftleft(
                F.col("row").bitwiseXOR(index), _TURN_BITS + _TIME_BITS
            )
            return F.shiftleft(
                self._digest(F.min(distance.bitwiseOR(F.col("time")))),
                index * self._digest_bits(),
            )

        digests = reduce(_bitwise_or, map(aggregate_slot, range(self.band_rows)))
        by_band = (
            F.max(F.when(F.col("band") == index, F.col("digests")))
            for index in range(self.bands)
        )
        # Group by band first; otherwise a line's groups fill adjacent hash map entries and collide with other lines.
        banded = filtered.groupBy("band", *keys).agg(digests.alias("digests"))
        return banded.groupBy(*keys).agg(F.array(*by_band).alias("signature"))

    def first_shared_band(self, a: Column, b: Column) -> Column:
        """Return the value of the first band in which two signatures match."""
        return F.coalesce(
            *(F.when(a[band] == b[band], a[band]) for band in range(self.bands))
        )

    def _least_slots(self) -> float:
        return self.least_agreement * self.bands * self.band_rows * self.percent / 100

    def sketch(self, signature: Column) -> Column:
        """Pack the low four bits of each signature slot into a compact sketch that makes ``may_be_plausible`` cheap."""
        slots = product(range(self.bands), range(self.band_rows))
        nibbles = [
            self._digest(F.coalesce(signature[band], F.lit(0)), row).bitwiseAND(0xF)
            for band, row in slots
        ]
        shifted = [
            F.shiftleft(nibble, 4 * (slot % _SKETCH_SLOTS))
            for slot, nibble in enumerate(nibbles)
        ]
        parts = (
            shifted[start : start + _SKETCH_SLOTS]
            for start in range(0, len(shifted), _SKETCH_SLOTS)
        )
        return F.struct(
            *(
                reduce(_bitwise_or, part).alias(f"part_{index}")
                for index, part in enumerate(parts)
            )
        )

    def may_be_plausible(self, a: Column, b: Column) -> Column:
        """Check whether two sketches match in enough slots. Always true if their signatures pass ``is_plausible``."""
        num_slots = self.bands * self.band_rows

        def count_mismatches(part: str) -> Column:
            bits = (
                F.shiftrightunsigned(a[part].bitwiseXOR(b[part]), bit)
                for bit in range(4)
            )
            return F.bit_count(reduce(_bitwise_or, bits).bitwiseAND(_LOWEST_BITS))

        parts = (
            f"part_{index}" for index in range(math.ceil(num_slots / _SKETCH_SLOTS))
        )
        return sum(map(count_mismatches, parts)) <= math.floor(
            num_slots - self._least_slots()
        )

    def is_plausible(self, a: Column, b: Column) -> Column:
        """Check whether two signatures meet the ``least_agreement`` threshold."""

        def add_matches(acc: Column, difference: Column) -> Column:
            matches = (
                self._digest(difference, row).eqNullSafe(0).cast("int")
                for row in range(self.band_rows)
            )
            return sum(matches, acc)

        match_count = F.aggregate(
            F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), add_matches
        )
        return match_count >= self._least_slots()
