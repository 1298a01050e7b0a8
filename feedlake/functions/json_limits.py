"""Rewrite valid JSON that exceeds Spark's parser limits into parsable JSON containing the same posts.

The parser rejects nesting deeper than 1,000 levels and keys longer than 50,000 characters, and keys that differ only in
unpaired surrogates make it fail later. The patterns here are possessive, so they need linear time and no stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.arrays import let, record
from feedlake.schemas import FOLDED_FIELD, RESULT_WRAPPER_FIELDS

# Depths at which parsing is deferred. Other values have a higher limit than embedded posts so post fields stay intact.
_FOLD_POSTS_AT, _FOLD_ANYTHING_AT = 900, 930

_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NAME = rf'(?s)("{_CHARACTER}{{1000}}+){_CHARACTER}++("\s*+:)|({_STRING}|".*+)'
_UP_TO_A_BRACKET = rf'(?s)(?:{_STRING}|[^"\[\]{{}}]++)*+(?:[\[\]{{}}]|.*+)'
_DEFERRED_TEXT = rf"(?s)\A({_STRING})\}}"
_NAME_BEFORE_OBJECT = r'("[^"]*+")\s*+:\s*+\{\z'
_SURROGATE_PAIR = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_LONE_SURROGATE = rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!u[dD][89a-fA-F]).)*+)\\u\p{{XDigit}}{{4}}"


def replace_lone_surrogates(text: Column) -> Column:
    """Replace each unpaired surrogate escape with ``?``, which Spark would convert it to anyway."""
    may_have_surrogate = text.contains(r"\ud") | text.contains(r"\uD")
    return F.when(
        may_have_surrogate, F.regexp_replace(text, _LONE_SURROGATE, "$1?")
    ).otherwise(text)


def _tokenize(text: Column) -> Column:
    """Split the text after every bracket outside a string literal."""
    return F.regexp_extract_all(text, F.lit(_UP_TO_A_BRACKET), 0)


def truncate_long_names(text: Column) -> Column:
    """Truncate overlong JSON keys. None of the keys that the pipeline reads is long enough to be affected."""
    return F.regexp_replace(text, _LONG_NAME, "$1$2$3")


def flatten_containers(text: Column) -> Column:
    """Flatten JSON into a comma-separated list of all its objects and arrays, each with its nested containers emptied.

    The output is two levels deep but preserves each character's context, so it has a syntax error if and only if an
    input container does, at any depth. No stack is needed: a token's depth is derived from the number of preceding
    opening brackets, and sorting by depth groups the tokens of each container together.
    """

    def annotate_tokens(tokens: Column) -> Column:
        def annotate_token(token: Column, index: Column) -> Column:
            bracket = F.right(token, F.lit(1))
            prev_bracket = F.right(F.get(tokens, index - 1), F.lit(1))
            prefix = F.when(
                prev_bracket.isin("[", "{"), F.concat(F.lit(","), prev_bracket)
            )
            suffix = F.when(bracket == "[", "]").when(bracket == "{", "}")
            return record(
                place=index,
                opens=suffix.isNotNull(),
                piece=F.concat_ws("", prefix, token, suffix),
            )

        return F.transform(tokens, annotate_token)

    def concat_by_depth(tokens: Column) -> Column:
        def assign_depths(is_opening: bool) -> Column:
            def with_depth(token: Column, filtered_index: Column) -> Column:
                depth = (2 * filtered_index - token["place"]) * (
                    1 if is_opening else -1
                )
                return record(level=depth, place=token["place"], piece=token["piece"])

            return F.transform(
                F.filter(tokens, lambda token: token["opens"] == is_opening), with_depth
            )

        return F.array_join(
            F.sort_array(F.concat(assign_depths(True), assign_depths(False)))["piece"],
            "",
        )

    return let(let(_tokenize(text), annotate_tokens), concat_by_depth)


def _deep_value_bounds(text: Column) -> Column:
    """Return byte offsets: 0, the start and end of each outermost value over the depth limit, and the text length."""

    def scan_token(state: Column, token: Column) -> Column:
        end = state.end + F.octet_length(token)
        is_closing = F.right(token, F.lit(1)).isin("]", "}")
        wraps_post = F.get_json_object(
            F.regexp_extract(token, _NAME_BEFORE_OBJECT, 1), "$"
        ).isin(*RESULT_WRAPPER_FIELDS)
        is_too_deep = (state.level >= _FOLD_POSTS_AT) & (
            (state.level >= _FOLD_ANYTHING_AT) | wraps_post
        )
        deferral = (
            F.when(
                is_closing & (state.fold.level == state.level),
                _append_bound(state, end, F.lit(None)),
            )
            .when(
                ~is_closing & state.fold.level.isNull() & is_too_deep,
                _append_bound(state, end - 1, state.level + 1),
            )
            .otherwise(state.fold)
        )
        return record(
            end=end,
            level=state.level + F.when(is_closing, -1).otherwise(1),
            fold=deferral,
        )

    initial = F.expr(
        "struct(0 AS end, 0 AS level, struct(CAST(NULL AS INT) AS level, array(0) AS bounds) AS fold)"
    )
    return F.aggregate(
        _tokenize(text),
        initial,
        scan_token,
        lambda state: F.concat(state.fold.bounds, F.array(state.end)),
    )


def _append_bound(state: Column, offset: Column, depth: Column) -> Column:
    return record(level=depth, bounds=F.concat(state.fold.bounds, F.array(offset)))


def defer_deep_values(text: Column) -> Column:
    """Replace each value over the depth limit with a placeholder object containing its raw, unvalidated JSON.

    That JSON is parsed, with its own deep values deferred in turn, only if expanding the post tree reaches it.
    """

    def join_segments(source: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            segment = F.substring(
                source.bytes, start + 1, F.get(source.bounds, index + 1) - start
            ).cast("string")
            return F.when((index % 2 == 0) | segment.isNull(), segment).otherwise(
                F.to_json(record(**{FOLDED_FIELD: segment}))
            )

        return F.array_join(F.transform(source.bounds, render_segment), "")

    return let(
        record(bytes=text.cast("binary"), bounds=_deep_value_bounds(text)),
        join_segments,
    )


def restore_deep_values(text: Column) -> Column:
    """Restore the original text of each deferred value in JSON serialized by Spark."""

    def restore_segment(segment: Column, index: Column) -> Column:
        deferred_json = F.get_json_object(
            F.regexp_extract(segment, _DEFERRED_TEXT, 1), "$"
        )
        return F.when(index == 0, segment).otherwise(
            F.concat(deferred_json, F.regexp_replace(segment, _DEFERRED_TEXT, ""))
        )

    return F.array_join(
        F.transform(F.split(text, rf'\{{"{FOLDED_FIELD}":'), restore_segment), ""
    )
