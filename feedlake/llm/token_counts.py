"""Linear-time greedy WordPiece token counting, using a trie with failure links (Song et al., "Fast WordPiece")."""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from feedlake.llm.batches import Words, split_by_bytes, run_sums, split_words

# Prefix of word-initial pieces; this byte never occurs within a word. All other pieces are continuations.
WORD_START = b" "

_ROOT, _NO_LINK = 0, -1

# Indexed by trie node: its children, its failure link, and the number of pieces emitted when following that link.
Automaton = tuple[list[dict[int, int]], list[int], list[int]]


def read_pieces(path: str) -> list[bytes]:
    """Read pieces from a SentencePiece ``.model`` file, or a text file with one per line (``##`` marks continuations)."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            n
            for n in range(model.get_piece_size())
            if not any(check(n) for check in special_checks)
        )
        return [
            model.id_to_piece(n).encode().replace("▁".encode(), WORD_START)
            for n in regular_ids
        ]
    entries = Path(path).read_bytes().split()
    return [
        entry.removeprefix(b"##") if entry.startswith(b"##") else WORD_START + entry
        for entry in entries
    ]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Build a trie of the pieces and precompute each node's failure link.

    On a mismatch, greedy matching pops the longest pieces from the front of the consumed input until the remaining
    suffix is in the trie. The failure link points to that suffix. Only the number of popped pieces is stored.
    """
    children: list[dict[int, int]] = [{}]
    terminal_nodes = set()
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            if (node := children[node].setdefault(byte, len(children))) == len(
                children
            ):
                children.append({})
        terminal_nodes.add(node)

    failure_links = [_NO_LINK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            suffix_node = failure_links[parent]
            num_popped = pop_counts[parent]
            while suffix_node != _NO_LINK and byte not in children[suffix_node]:
                suffix_node, num_popped = (
                    failure_links[suffix_node],
                    num_popped + pop_counts[suffix_node],
                )
            if suffix_node != _NO_LINK:
                failure_links[node], pop_counts[node] = (
                    children[suffix_node][byte],
                    num_popped,
                )
    return children, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Count the word's longest-match-first pieces in a single pass. Return 0 if it cannot be tokenized."""
    children, failure_links, pop_counts = automaton
    node, count = _ROOT, 0
    for byte in WORD_START + word:
        while (child := children[node].get(byte)) is None:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NO_LINK:
                return 0
        node = child
    while node not in (_ROOT, _NO_LINK):
        node, count = failure_links[node], count + pop_counts[node]
    return count if node == _ROOT else 0


def count_batch(automaton: Automaton, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``count_tokens`` counts for a batch of texts already split into words."""
    piece_counts = np.array(
        [count_pieces(automaton, word) for word in words.distinct.to_pylist()], np.int64
    )
    known = run_sums(piece_counts[words.codes], words.counts)
    unknown = run_sums((piece_counts == 0)[words.codes], words.counts)
    return {"n_words": words.counts, "n_tokens": known + unknown, "n_unknown": unknown}


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], lowercase: bool = False
) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` for each document (``doc_id``, ``text``), without a shuffle.

    Text is split on ASCII whitespace, and A-Z is lowercased if ``lowercase`` is set. A word that cannot be tokenized
    counts as one unknown token. The automaton's size depends only on the vocabulary, and it runs once per distinct
    word in a batch.

    Null and empty texts have zero counts, and there is no limit on text or word length. Rows are processed
    independently, so null ids and duplicates are preserved. Other columns are ignored. Empty input gives empty output.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        build_automaton(pieces)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            counts = count_batch(
                broadcast_automaton.value, split_words(batch["text"], lowercase)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")
    )
    return texts.mapInArrow(
        count_partition, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
