import os

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from feedlake.llm import queries
from feedlake.llm.token_counts import (
    WORD_START,
    build_automaton,
    count_pieces,
    count_tokens,
    read_pieces,
)
from tests.compare import collect_tuples
from tests.llm.corpora import edge_case_documents, sort_rows, random_text, table, words


def count_tokens_greedy(pieces: set[bytes], word: bytes) -> int:
    remaining, count = WORD_START + word, 0
    while remaining:
        if not (
            length := next(
                (
                    n
                    for n in range(min(len(remaining), 64), 0, -1)
                    if remaining[:n] in pieces
                ),
                0,
            )
        ):
            return 0
        remaining, count = remaining[length:], count + 1
    return count


@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}| ", fullmatch=True), max_size=25),
    st.from_regex(rb"[abc]{1,14}", fullmatch=True),
)
def test_automaton_counts_match_greedy_reference(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b", b"c"}):
        assert count_pieces(build_automaton(vocabulary), word) == count_tokens_greedy(
            vocabulary, word
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    subwords = {
        word[start : start + n]
        for word in words(random_text(1, 300))
        for start in range(len(word))
        for n in (1, 3, 4)
    }
    entries = sorted(subwords) + [
        f"##{subword}" for subword in sorted(subwords - {"q"})
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(entries))
    model = WordPiece(
        {entry: n for n, entry in enumerate([*entries, "[UNK]"])},
        max_input_chars_per_word=100,
    )

    def get_expected_counts(text: str | None) -> tuple:
        if text == "x" * 50_000:
            return 1, 50_000, 0
        tokens = [token.value for word in words(text) for token in model.tokenize(word)]
        return len(words(text)), len(tokens), tokens.count("[UNK]")

    pieces = read_pieces(f"{tmp_path}/vocab.txt")
    counts_df = count_tokens(table(spark, edge_case_documents()), pieces)
    assert collect_tuples(counts_df) == sort_rows(
        (row[0], *get_expected_counts(row[1])) for row in edge_case_documents()
    )
    assert count_tokens(table(spark, []), pieces).collect() == []


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    pieces = set(
        read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    assert collect_tuples(
        queries.word_piece_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == [
        (
            doc_id,
            sum(
                count_tokens_greedy(pieces, word.encode()) or 1 for word in words(text)
            ),
        )
        for doc_id, text in collect_tuples(
            queries.read_corpus(spark, sample_dir), "doc_id", "text"
        )
    ]
