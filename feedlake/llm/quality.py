"""Quality filtering with thresholds fitted from quantile sketches per language and source, then joined to documents.

Typical word lengths and symbol ratios vary between languages and between sources such as news and code forums, so each
document is compared with its own group. This module uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, record
from feedlake.llm.columns import fingerprint, has_word, unpack_row, pack_row, words
from feedlake.llm.staging import skew_aware_join, stage

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
VERDICT_COLUMNS = ["base_failed", "kept", "failed_rules"]

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class QualityRule:
    """Limits a ratio of two signals to ``reach`` times the spread above its group's median (and below, if two-sided).

    ``least_spread`` is the minimum spread. It keeps the bounds from collapsing to the median when most values are equal.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    reach: float = 6.0
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio that this rule checks."""
        return F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))

    def fences(self, sketch: Column) -> Column:
        """Compute a group's ``low`` and ``high`` outlier bounds from its quantile sketch of ratios.

        The spread uses the quartile nearer the median, so outliers have little effect until they are half the group.
        """
        lower, median, upper = (
            F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
            for rank in (0.25, 0.5, 0.75)
        )
        margin = self.reach * F.greatest(
            2 * F.least(median - lower, upper - median), F.lit(self.least_spread)
        )
        return record(
            low=median - margin if self.two_sided else F.lit(float("-inf")),
            high=median + margin,
        )

    def passes(self, bounds: Column) -> Column:
        """Return whether the ratio lies within ``bounds``, inclusive."""
        return self.ratio().between(bounds.low, bounds.high)


@dataclass(frozen=True)
class QualityPolicy:
    """The adaptive rules, the two base limits, and the minimum group size for fitting per-group thresholds."""

    rules: tuple[QualityRule, ...] = (
        QualityRule(
            "word_length", "word_chars", "n_words", least_spread=0.3, two_sided=True
        ),
        QualityRule("symbols", "n_symbols", "n_words", least_spread=0.02),
        QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.07),
        QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.07),
    )
    least_words: int = 50
    most_repeat_percent: int = 50
    least_documents: int = 30


DEFAULT_POLICY = QualityPolicy()


def _find_duplicates(elements: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements with a duplicate key in O(n log n). Sorting the elements must also order them by key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            return (key(element) == key(F.get(ordered, index - 1))) | (
                key(element) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return let(F.sort_array(elements), filter_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first compared as longs, with a hash in the upper 32 bits and the start index in the lower 32. Only
    those with a duplicate hash are compared word by word.
    """

    def encode_trigram(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.hash(word, tokens[start + 1], tokens[start + 2]).cast("long"), 32
        ).bitwiseOR(start)

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return record(
            words=F.slice(tokens, start + 1, 3), places=F.sequence(start, start + 2)
        )

    trigrams = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))), encode_trigram
    )
    candidates = F.transform(
        _find_duplicates(trigrams, lambda encoded: F.shiftright(encoded, 32)),
        decode_trigram,
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                _find_duplicates(candidates, lambda trigram: trigram.words).places
            )
        )
    )


def compute_signals(text: Column) -> Column:
    """Compute a struct of ``SIGNAL_COLUMNS``. Lines without words are not counted; null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))

    def build_signals(tokens: Column, lines: Column) -> Column:
        counts = (
            F.size(tokens),
            F.length(F.array_join(tokens, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(tokens),
            F.size(lines),
        )
        return record(
            **{
                name: count.cast("long")
                for name, count in zip(SIGNAL_COLUMNS, counts, strict=True)
            }
        )

    lines_with_words = F.filter(F.split(text, "\n"), has_word)
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_signals(tokens, lines)
        ),
    )


def fit_thresholds(
    signals: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each rule's bounds (``fences``) per ``lang`` and ``source``, from those columns and ``SIGNAL_COLUMNS``.

    Each task sketches its own rows and only sketches are shuffled, so a large source does not cause skew. A group with
    too few documents falls back to its language's merged sketch, or to the corpus sketch if that is also too small.
    """

    def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
        merge_aggs = (
            F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
            for rule in policy.rules
        )
        return sketches.groupBy(*group_cols).agg(
            F.sum("documents").alias("documents"), *merge_aggs
        )

    def get_bounds(min_documents: int) -> Column:
        rule_bounds = record(
            **{rule.name: rule.fences(F.col(rule.name)) for rule in policy.rules}
        )
        return F.when(F.col("documents") >= min_documents, rule_bounds)

    sketch_aggs = (
        F.kll_sketch_agg_double(rule.ratio(), _SKETCH_SIZE).alias(rule.name)
        for rule in policy.rules
    )
    by_group = signals.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *sketch_aggs
    )
    groups = stage(by_group.withColumn("language", fingerprint("lang"))).rows
    languages = stage(merge_sketches(groups, "language"))
    default = merge_sketches(languages.rows).select(get_bounds(1)).scalar()
    bounds = get_bounds(policy.least_documents)
    fallbacks = languages.select(
        "language", F.coalesce(bounds, default).alias("fallback")
    )
    with_fallback = skew_aware_join(groups, fallbacks, "language", "source")
    return with_fallback.select(
        "lang", "source", F.coalesce(bounds, "fallback").alias("fences")
    )


def _group_key() -> Column:
    return fingerprint(F.isnull("lang"), "lang", "source").alias("group")


def _stage_signals(
    docs: DataFrame, passthrough: Column, policy: QualityPolicy
) -> DataFrame:
    """Compute each text's signals once and stage them alongside the ``passthrough`` column."""
    base_failed = (F.col("n_words") < policy.least_words) | (
        100 * F.col("n_repeat_words") > policy.most_repeat_percent * F.col("n_words")
    )
    signals = docs.select(
        passthrough,
        "lang",
        "source",
        F.inline_outer(F.array(compute_signals(F.col("text")))),
    )
    return stage(signals.withColumn("base_failed", base_failed)).rows


def fit(docs: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Fit thresholds on ``docs``, returning a table that can be stored and applied to these or other documents."""
    return stage(
        fit_thresholds(
            _stage_signals(docs, F.col("doc_id"), policy).filter(~F.col("base_failed")),
            policy,
        )
    ).rows


def _apply_rules(
    docs: DataFrame,
    passthrough: Column,
    policy: QualityPolicy,
    fitted: DataFrame | None,
) -> DataFrame:
    signals = _stage_signals(docs, passthrough, policy)
    if fitted is None:
        fitted = fit_thresholds(signals.filter(~F.col("base_failed")), policy)
    thresholds = stage(fitted.select(_group_key(), "fences"))
    failures = [
        F.when(~rule.passes(F.col("fences")[rule.name]), rule.name)
        for rule in policy.rules
    ]
    return (
        skew_aware_join(
            signals.select("*", _group_key()), thresholds, "group", "word_chars", "left"
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def assess_quality(
    docs: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    fitted: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``SIGNAL_COLUMNS`` and ``VERDICT_COLUMNS`` for each document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. ``base_failed`` flags non-prose regardless of group:
    too few words, or mostly repeated ones. The remaining documents are used to fit the thresholds and are ``kept``
    unless they have ``failed_rules``. Sketches of large groups are randomised, so bounds may vary slightly between
    runs. Pass the output of ``fit`` as ``fitted`` for deterministic results; groups missing from it get only the base
    checks.

    Null and empty texts have all-zero signals and fail the base checks. A null language or source forms a regular
    group, and null IDs pass through. Bounds are inclusive. Texts are never truncated. Duplicate rows are each counted
    and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _apply_rules(docs, F.col("doc_id"), policy, fitted).select(
        "doc_id", *SIGNAL_COLUMNS, *VERDICT_COLUMNS
    )


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    fitted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names."""
    return (
        _apply_rules(docs, pack_row(docs), policy, fitted)
        .filter("kept")
        .select(*unpack_row(docs))
    )
