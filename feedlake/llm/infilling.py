"""Build fill-in-the-middle (FIM) training examples by moving each text's middle to the end, delimited by markers.

Segments are never sliced out. A batch is a single byte array in which all bytes of a segment shift by the same offset.
The offsets are stored as a difference array, expanded to every byte with a cumulative sum, and applied in one scatter.
Restoring recomputes the same offsets from the markers and applies the inverse gather.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import as_binary, split_by_bytes, run_offsets, from_binary
from feedlake.llm.columns import unpack_row, pack_row

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Column indices for per-segment arrays, in original text order.
_PREFIX, _MIDDLE, _SUFFIX = range(3)

_EXAMPLE_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output binary"
)


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return ~is_space[:-1] & is_space[1:]


def _line_boundaries(data: np.ndarray) -> np.ndarray:
    return data[:-1] == 0x0A


def _character_boundaries(data: np.ndarray) -> np.ndarray:
    return data[1:] & 0xC0 != 0x80


# Maps each unit to a function that flags token boundaries between adjacent bytes.
_TOKEN_BOUNDARIES = {
    "word": _word_boundaries,
    "line": _line_boundaries,
    "character": _character_boundaries,
}


@dataclass(frozen=True)
class Infilling:
    """FIM settings: ``percent`` of the texts are rearranged, and ``spm_percent`` of those put the suffix first.

    ``markers`` are the sentinels that precede the prefix, middle and suffix. A marker must not contain another or end
    with the start of any marker, otherwise text adjacent to a marker could produce a false match.

    Texts are split at token boundaries defined by ``unit``. A ``word`` includes its leading whitespace, and a ``line``
    includes its line feed. ``character`` also allows splits inside words, like an editor's cursor position.
    """

    percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit: str = "word"

    def __post_init__(self):
        if self.unit not in _TOKEN_BOUNDARIES:
            raise ValueError(
                f"the unit must be one of {', '.join(_TOKEN_BOUNDARIES)}, not {self.unit!r}"
            )
        is_nested = any(a in b for a, b in permutations(self.markers, 2))
        has_overlap = any(
            a.endswith(b[:size])
            for a, b in product(self.markers, repeat=2)
            for size in range(1, len(b))
        )
        if is_nested or has_overlap:
            raise ValueError(f"the markers {self.markers} can overlap")

    def draws(self, doc_id: Column) -> list[Column]:
        """Hash the seed and id into four unsigned 32-bit random draws, so that retries and reruns are deterministic."""
        digest = F.sha2(
            F.concat(
                F.lit(f"{self.seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))
            ),
            256,
        )
        return [
            F.conv(F.substring(digest, 1 + 8 * index, 8), 16, 10).cast("long")
            for index in range(4)
        ]

    def form(self, text: Column, fim_draw: Column, spm_draw: Column) -> Column:
        """Choose a text's output format (plain, PSM or SPM) from two random draws."""
        is_plain = (fim_draw % 100 >= self.percent) | (text == "")
        for marker in self.markers:
            is_plain |= text.contains(marker)
        return (
            F.when(is_plain, PLAIN)
            .when(spm_draw % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )

    def marker_sizes(self, forms: np.ndarray) -> np.ndarray:
        """Return the byte length of the marker before each segment, or zero for plain texts."""
        return np.outer(
            forms != PLAIN, [len(marker.encode()) for marker in self.markers]
        )


DEFAULT_INFILLING = Infilling()


def _token_ends(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return the end offset of every token. The end of a text always terminates a token."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = _TOKEN_BOUNDARIES[unit](data)
    is_end[offsets[offsets > 0]] = True
    return np.flatnonzero(is_end)


def _segment_offsets(
    sizes: np.ndarray, marker_sizes: np.ndarray, forms: np.ndarray
) -> np.ndarray:
    """Return the start offset of each segment in the batch's output."""
    total_sizes = sizes + marker_sizes
    relative_offsets = np.zeros_like(total_sizes)
    relative_offsets[:, _PREFIX] = np.where(forms == SPM, total_sizes[:, _SUFFIX], 0)
    relative_offsets[:, _SUFFIX] = np.where(forms == SPM, 0, total_sizes[:, _PREFIX])
    relative_offsets[:, _MIDDLE] = total_sizes[:, _PREFIX] + total_sizes[:, _SUFFIX]
    return (
        run_offsets(total_sizes.sum(axis=1))[:-1, None]
        + relative_offsets
        + marker_sizes
    )


def _byte_destinations(sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the output index of every byte in the batch's texts."""
    sources = run_offsets(sizes.ravel())
    is_nonempty = sizes.ravel() > 0
    deltas = np.zeros(sources[-1], np.int64)
    deltas[sources[:-1][is_nonempty]] = np.diff(
        (targets.ravel() - sources[:-1])[is_nonempty], prepend=0
    )
    shifts = np.cumsum(deltas, out=deltas)
    return np.add(shifts, np.arange(len(shifts)), out=shifts)


def rearrange(
    texts: pa.Array, draws: np.ndarray, forms: np.ndarray, settings: Infilling
) -> dict[str, pa.Array]:
    """Build the ``fill_in_middle`` columns for a batch of UTF-8 texts. Two ``draws`` per text set its split points."""
    data, offsets = from_binary(texts)
    is_plain = forms == PLAIN
    token_ends = _token_ends(data, offsets, settings.unit)
    token_offsets = np.searchsorted(token_ends, offsets, "right")
    token_counts = np.diff(token_offsets)
    split_points = np.where(
        is_plain[:, None],
        token_counts[:, None],
        np.sort(draws % (token_counts[:, None] + 1)),
    )
    segment_bounds = np.column_stack(
        [
            offsets[:-1],
            np.append(0, token_ends)[token_offsets[:-1, None] + split_points],
            offsets[1:],
        ]
    )

    sizes = np.diff(segment_bounds)
    marker_sizes = settings.marker_sizes(forms)
    targets = _segment_offsets(sizes, marker_sizes, forms)
    output_offsets = run_offsets((sizes + marker_sizes).sum(axis=1))
    output = np.empty(output_offsets[-1], np.uint8)
    output[_byte_destinations(sizes, targets)] = data
    for segment, marker in enumerate(map(str.encode, settings.markers)):
        output[targets[~is_plain, segment, None] + np.arange(-len(marker), 0)] = (
            np.frombuffer(marker, np.uint8)
        )

    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    char_counts = sizes - np.diff(np.searchsorted(continuation_indices, segment_bounds))
    return {
        "n": pa.array(token_counts),
        "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(char_counts[:, _PREFIX], mask=is_plain),
        "middle_chars": pa.array(char_counts[:, _MIDDLE], mask=is_plain),
        "output": as_binary(output, output_offsets),
    }


def restore_texts(
    outputs: pa.Array, forms: np.ndarray, settings: Infilling
) -> pa.Array:
    """Invert ``rearrange``, returning null for any output that lacks the markers its format requires."""
    is_valid = outputs.is_valid().to_numpy(zero_copy_only=False) & np.isin(
        forms, [PLAIN, PSM, SPM]
    )
    outputs = outputs.fill_null(b"")
    data, offsets = from_binary(outputs)
    lengths = np.diff(offsets)
    marker_sizes = settings.marker_sizes(forms)
    marker_offsets = np.column_stack(
        [pc.find_substring(outputs, marker).to_numpy() for marker in settings.markers]
    )
    prefix, middle, suffix = marker_offsets.T
    ends = np.column_stack(
        [
            np.where(forms == SPM, middle, suffix),
            lengths,
            np.where(forms == SPM, prefix, middle),
        ]
    )
    starts = marker_offsets + marker_sizes
    is_valid &= (forms == PLAIN) | (
        (marker_offsets.min(axis=1) == 0) & (ends >= starts).all(axis=1)
    )

    is_passthrough = ((forms == PLAIN) | ~is_valid)[:, None]
    sizes = np.where(is_passthrough, np.outer(lengths, [1, 0, 0]), ends - starts)
    restored = data[
        _byte_destinations(
            sizes, offsets[:-1, None] + np.where(is_passthrough, 0, starts)
        )
    ]
    return pc.if_else(
        is_valid, as_binary(restored, run_offsets(sizes.sum(axis=1))), None
    )


def fill_in_middle(
    docs: DataFrame, settings: Infilling = DEFAULT_INFILLING
) -> DataFrame:
    """Return ``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every document, without a shuffle.

    ``n`` counts the text's tokens (words by default), including any trailing remainder. Two random draws split the text
    at token boundaries into a prefix, middle and suffix, any of which may be empty. ``output`` contains each segment
    preceded by its marker, in the order given by ``form``: ``psm`` or ``spm``. A ``plain`` example has the original
    text and null lengths.

    Null text is treated as empty. Texts that are empty or contain a marker are always plain. Texts are never truncated.
    Rows with the same id get the same draws, and a null id is hashed as an empty string. Duplicate rows are preserved,
    other columns are ignored, and empty input produces no rows.
    """
    text = F.coalesce("text", F.lit(""))
    first_split_draw, second_split_draw, fim_draw, spm_draw = settings.draws(
        F.col("doc_id")
    )
    docs_with_draws = docs.select(
        "doc_id",
        text.cast("binary").alias("text"),
        first_split_draw.alias("first"),
        second_split_draw.alias("second"),
        settings.form(text, fim_draw, spm_draw).alias("form"),
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            draws = np.column_stack(
                [batch["first"].to_numpy(), batch["second"].to_numpy()]
            )
            examples = rearrange(
                batch["text"],
                draws,
                batch["form"].to_numpy(zero_copy_only=False),
                settings,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **examples})

    examples = docs_with_draws.mapInArrow(
        build_examples, f"doc_id {docs_with_draws.dtypes[0][1]}, {_EXAMPLE_SCHEMA}"
    )
    return examples.withColumn("output", F.col("output").cast("string"))


def restore(examples: DataFrame, settings: Infilling = DEFAULT_INFILLING) -> DataFrame:
    """Add a ``restored`` column with the exact text passed to ``fill_in_middle``, using only ``output`` and ``form``.

    The result is null if either column is null, the format is unknown, or the output lacks that format's markers. Other
    columns pass through, but an existing ``restored`` column is replaced.
    """
    packed = examples.select(
        pack_row(examples), F.coalesce("form", F.lit("")).alias("form")
    )
    output_index = [name.lower() for name in examples.columns].index("output")

    def restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = (
            batch.append_column(
                "output", batch["row"].field(output_index).cast(pa.binary())
            )
            for batch in batches
        )
        for batch in split_by_bytes(unpacked, "output"):
            restored = restore_texts(
                batch["output"], batch["form"].to_numpy(zero_copy_only=False), settings
            )
            yield pa.record_batch({"row": batch["row"], "restored": restored})

    restored_df = packed.mapInArrow(
        restore_batches,
        packed.select("row", F.lit(None).cast("binary").alias("restored")).schema,
    )
    return restored_df.select(
        *unpack_row(examples, ["restored"]), F.col("restored").cast("string")
    )
