"""Column expressions that unwrap and classify a post result and expand its tree of embedded posts.

A *result* is the feed's raw JSON for one post, as a VARIANT. A *node* is a valid result with its ``path`` in the tree:
``''`` at the root, plus ``r`` per retweet step and ``q`` per quote step.

Fields are extracted with a single cast to ``schemas.RESULT_OUTLINE``. Looking them up by path is several times slower,
because most of them are absent and Spark unwinds the stack for each miss.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from feedlake.functions.arrays import find, let, record
from feedlake.functions.documents import cast_variant, is_present, parse_deferred_result
from feedlake.functions.text import UNKNOWN, null_if_empty
from feedlake.schemas import FOLDED_FIELD, RESULT_OUTLINE, STRING, VARIANT

# Values of a result's __typename.
POST_TYPE = "Tweet"
UNAVAILABLE_TYPE = "TweetUnavailable"
TOMBSTONE_TYPE = "TweetTombstone"

CLASSIFICATION_FIELDS = ("status", "was_wrapped", "id", "result", "inner", "outline")


def _outline(result: Column) -> Column:
    return cast_variant(result, RESULT_OUTLINE)


def _holders(outline: Column) -> tuple[Column, Column]:
    return outline["legacy"]["retweeted_status_result"], outline["quoted_status_result"]


def _children(outline: Column) -> list[Column]:
    return [wrapper["result"] for wrapper in _holders(outline)]


def article(post: Column) -> Column:
    """Return the article in a typed result or outline, or null if the post has none."""
    return post["article"]["article_results"]["result"]


def classify_result(result: Column, **extra_fields: Column) -> Column:
    """Classify a result, unwrapping it at most once, into a struct of ``CLASSIFICATION_FIELDS`` and ``extra_fields``.

    ``status`` is ``ok`` for a valid post, else ``malformed``, ``no_id``, ``unavailable``, ``tombstone`` or
    ``no_legacy``. ``inner`` is the wrapper's content. The id is never ``rest_id``, which invalid results also have.
    """

    def unwrap_and_classify(outer: Column) -> Column:
        is_wrapped = is_present(outer["tweet"])
        inner = F.when(is_wrapped, outer["tweet"])
        legacy = cast_variant(
            F.coalesce(inner, result), MapType(STRING, VARIANT), "$.legacy"
        )

        def classify(outline: Column) -> Column:
            post_id = null_if_empty(outline["legacy"]["id_str"])
            status = (
                F.when(post_id.isNotNull(), "ok")
                .when(outer.isNull(), "malformed")
                .when(F.size(legacy) > 0, "no_id")
                .when(outline["__typename"] == UNAVAILABLE_TYPE, "unavailable")
                .when(outline["__typename"] == TOMBSTONE_TYPE, "tombstone")
                .otherwise("no_legacy")
            )
            return record(
                status=status,
                was_wrapped=is_wrapped,
                id=post_id,
                result=result,
                inner=inner,
                outline=outline,
                **extra_fields,
            )

        return let(F.when(is_wrapped, _outline(inner)).otherwise(outer), classify)

    return let(_outline(result), unwrap_and_classify)


def unavailable_reason(classified: Column) -> Column:
    """Return the feed's reason for an ``unavailable`` post, or null for any other status."""
    return F.when(
        classified["status"] == "unavailable",
        F.coalesce(classified["outline"]["reason"], F.lit(UNKNOWN)),
    )


def _unexpanded_node(
    path: Column, post_id: Column, result: Column, outline: Column
) -> Column:
    return record(
        path=path,
        id=post_id,
        result=result,
        outline=outline,
        retweets_post=F.lit(False),
    )


def _expand_node(node: Column) -> Column:
    """Return ``[retweeted, node, quoted]``, omitting children that are not posts."""

    def build_child(wrapper: Column, index: Column) -> Column:
        def build_node(result: Column, outline: Column) -> Column:
            path = F.concat(node["path"], F.when(index == 0, "r").otherwise("q"))
            post_id = F.when(
                outline["__typename"] == POST_TYPE, outline["legacy"]["id_str"]
            )
            return _unexpanded_node(path, post_id, result, outline)

        def parse_child(result: Column) -> Column:
            return let(_outline(result), lambda outline: build_node(result, outline))

        return F.when(
            wrapper.isNotNull(),
            let(
                F.coalesce(wrapper["result"], parse_deferred_result(wrapper)),
                parse_child,
            ),
        )

    def insert_parent(children: Column) -> Column:
        retweets_post = children[0]["outline"]["__typename"].eqNullSafe(POST_TYPE)
        return F.array(
            children[0], node.withField("retweets_post", retweets_post), children[1]
        )

    retweeted, quoted = _holders(node["outline"])
    return F.filter(
        let(F.transform(F.array(retweeted, quoted), build_child), insert_parent),
        lambda x: x["id"] != "",
    )


def _expand_level(nodes: Column, depth: Column) -> Column:
    def expand_if_at_depth(node: Column) -> Column:
        return F.when(
            F.length(node["path"]) + 1 == depth, _expand_node(node)
        ).otherwise(F.array(node))

    return F.flatten(F.transform(nodes, expand_if_at_depth))


def _depths(classified: Column) -> Column:
    """Return the sequence 1, 2, ... up to an upper bound on the depth of the result's tree.

    Every embedded post declares its type, so counting type names bounds the depth. Only the few results with
    grandchildren are scanned. Deferred JSON is not normalized, so objects are counted instead: at least three per post.
    """
    children = _children(classified["outline"])
    grandchild = F.coalesce(
        *(
            let(_outline(child), lambda outline: F.coalesce(*_children(outline)))
            for child in children
        )
    )

    def estimate_max_posts(text: Column) -> Column:
        object_bound = (F.regexp_count(text, F.lit(r"\{")) / 3).cast("int")
        return F.when(text.contains(FOLDED_FIELD), object_bound).otherwise(
            F.regexp_count(text, F.lit(f'"{POST_TYPE}"'))
        )

    max_depth = let(F.to_json(classified["result"]), estimate_max_posts)
    return F.when(F.coalesce(*children).isNull(), F.array()).otherwise(
        F.sequence(F.lit(1), F.when(grandchild.isNull(), 1).otherwise(max_depth))
    )


def expand_tree(classified: Column, **extra_fields: Column) -> Column:
    """Expand a classified result into nodes in emission order: retweeted subtree, the post itself, quoted subtree.

    Each is ``struct(path, id, result, retweets_post, reply_to_id, is_article, retweet_tweet_id, original,
    *extra_fields)``. ``retweets_post`` is true if the retweeted child has the post type, valid or not. For a retweet of
    a valid post, ``retweet_tweet_id`` is its direct child's id and ``original`` is the result at the end of the retweet
    chain, which is emitted first in its subtree. The array is null for an invalid result.

    The tree is expanded level by level within the row, so it needs neither a shuffle nor a depth limit.
    """
    content = F.coalesce(classified["inner"], classified["result"])
    root = _unexpanded_node(F.lit(""), classified["id"], content, classified["outline"])
    tree = F.aggregate(_depths(classified), F.array(root), _expand_level)

    def resolve_node(nodes: Column, node: Column) -> Column:
        retweet_path = F.concat(node["path"], F.lit("r"))
        return record(
            **{name: node[name] for name in ("path", "id", "result", "retweets_post")},
            reply_to_id=node["outline"]["legacy"]["in_reply_to_status_id_str"],
            is_article=article(node["outline"]).isNotNull(),
            retweet_tweet_id=find(nodes, lambda other: other["path"] == retweet_path)[
                "id"
            ],
            original=find(nodes, lambda other: other["path"].startswith(retweet_path))[
                "result"
            ],
            **extra_fields,
        )

    resolved = let(
        tree, lambda nodes: F.transform(nodes, lambda node: resolve_node(nodes, node))
    )
    return F.when(classified["status"] == "ok", resolved)


def node_source(path: Column, root_source: Column) -> Column:
    """Return a node's source: ``root_source`` for the root, else ``retweet`` or ``quote`` by its last path step."""
    return (
        F.when(path == "", root_source)
        .when(path.endswith("r"), "retweet")
        .otherwise("quote")
    )
