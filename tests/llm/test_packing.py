import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm import packing, queries
from feedlake.llm.packing import PackingLimits
from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpora import (
    mutate_text,
    edge_case_documents,
    random_text,
    table,
    words,
)


def reference_bin_packing(
    chunks: list[tuple], limits: PackingLimits
) -> list[tuple[int, int]]:
    def satisfies_limits(contents: list[tuple]) -> bool:
        sizes, sources, clusters = zip(*contents, strict=True)
        cluster_ids = [cluster for cluster in clusters if cluster is not None]
        no_conflicts = len(set(cluster_ids)) == len(cluster_ids) and (
            limits.repeat_sources or len(set(sources)) == len(sources)
        )
        return (
            no_conflicts
            and sum(sizes) <= limits.capacity
            and len(set(sources)) <= limits.most_sources
        )

    bins, placements = defaultdict(list), []
    for chunk in chunks:
        loads = {
            bin_id: sum(size for size, *_ in contents)
            for bin_id, contents in bins.items()
            if satisfies_limits([*contents, chunk])
        }
        best_bin = max(loads, key=loads.get, default=len(bins))
        placements.append((best_bin, loads.get(best_bin, 0)))
        bins[best_bin].append(chunk)
    return placements


@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([*"abc", None]),
            st.none() | st.integers(0, 4),
        ),
        min_size=1,
    ),
    st.builds(PackingLimits, st.just(12), st.integers(1, 4), st.booleans()),
)
def test_best_fit_selects_tightest_compatible_bin(chunks, limits):
    assert list(
        packing.pack_best_fit(*zip(*chunks, strict=True), limits)
    ) == reference_bin_packing(chunks, limits)


def test_every_token_is_packed_once_within_limits(
    spark, uncoalesced, everything_is_hot
):
    rng = random.Random(1)
    limits = PackingLimits(capacity=256, most_sources=3)
    texts = [random_text(seed, rng.randint(1, 400)) for seed in range(600)] + [
        random_text(0, 30)
    ] * 300
    rows = [
        (doc_id, text, "en", rng.choice("aaabcdef"))
        for doc_id, text in enumerate(texts)
    ] + edge_case_documents()
    packed_df = packing.pack_documents(table(spark, rows), limits, lane_pieces=300)

    lengths = [(row[0], len(words(row[1]))) for row in rows]
    spans = [
        (doc_id, start, min(n - start, 256))
        for doc_id, n in lengths
        for start in range(0, max(n, 1), 256)
    ]
    assert Counter(collect_tuples(packed_df, "doc_id", "start", "n_tokens")) == Counter(
        spans
    )
    sequences = defaultdict(list)
    for chunk in collect_dicts(packed_df.orderBy("offset")):
        sequences[chunk["sequence_id"]].append(chunk)
    assert [chunk["n_tokens"] for chunk in sequences.pop(None)] == [0] * 4
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk["n_tokens"] for chunk in chunks), initial=0
        )
        assert [chunk["offset"] for chunk in chunks] == offsets and total_tokens <= 256
        assert len({chunk["cluster"] for chunk in chunks}) == len(chunks)
        assert len({chunk["source"] for chunk in chunks}) <= 3
    # Each of the 300 duplicates needs its own sequence, as does each chunk too large to share one with a duplicate.
    assert len(sequences) <= 1.02 * (300 + sum(n > 256 - 30 for *_, n in spans))
    assert collect_tuples(
        packing.pack_documents(
            table(spark, rows[::-1], partitions=5), limits, lane_pieces=300
        )
    ) == collect_tuples(packed_df)


def test_query_matches_reference_packing_and_separates_near_duplicates(spark, tmp_path):
    originals = [random_text(seed, 60 + 13 * seed) for seed in range(25)]
    near_duplicates = [
        f"{mutate_text(text, 1, 1)} {random_text(99, 4)}" for text in originals[:12]
    ]
    rows = [
        (doc_id, text, "en", "abcdef"[doc_id % 6])
        for doc_id, text in enumerate(originals + near_duplicates)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    token_counts = dict(
        collect_tuples(
            queries.word_piece_counts(spark, str(tmp_path)), "doc_id", "n_tokens"
        )
    )
    assert len(set(token_counts.values())) == len(rows)

    sorted_ids = sorted(token_counts, key=token_counts.get, reverse=True)
    placements = reference_bin_packing(
        [(token_counts[doc_id], rows[doc_id][3], doc_id % 25) for doc_id in sorted_ids],
        PackingLimits(),
    )
    packed = collect_tuples(
        queries.packed_sequences(spark, str(tmp_path)),
        "doc_id",
        "n_tokens",
        "sequence_id",
        "offset",
    )
    assert packed == sorted(
        (doc_id, token_counts[doc_id], *placement)
        for doc_id, placement in zip(sorted_ids, placements, strict=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(table(spark, [])).collect() == []
