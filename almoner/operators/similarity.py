"""Exact similarity joins that avoid an all-pairs comparison.

The set joins take distinct ``(owner, item)`` rows and use prefix filtering (Chaudhuri, Ganti and Kaushik,
2006; Xiao and others, 2008): items are ordered by ascending frequency, and two sets with enough overlap must
share an item in their prefixes. An item held by a third of all owners therefore generates no candidates by itself.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, levenshtein, struct

from almoner.functions.text import is_one_edit_apart
from almoner.operators.skew import find_hot_keys, salted_join, tiled_join
from almoner.sources.scratch import materialize

# Items of similar frequency are hashed into this many ordered buckets, which bounds the window size per set.
STEPS_PER_RARITY = 1024


def find_overlapping_sets(memberships: DataFrame) -> DataFrame:
    """Return the pairs of owners that share at least two items.

    Returns ``owner_a``, ``owner_b``, ``shared``, ``size_a`` and ``size_b``, with ``owner_a < owner_b``.

    Each owner's most frequent item is excluded from its prefix. A pair that shares two items still joins on the
    rarer one, and only its most frequent shared item can have been excluded, so one lookup completes the count.
    """
    with_frequency = _with_item_owners(memberships)
    owner_stats = materialize(
        with_frequency.groupBy("owner").agg(
            count("*").alias("size"), F.max(struct("item_owners", "item")).alias("held")
        )
    )
    prefixes = salted_join(
        with_frequency.filter("item_owners > 1"), owner_stats, ["owner"]
    ).filter("item <> held.item")
    prefixes = prefixes.select(
        "item", "item_owners", struct("owner", "size", "held").alias("a")
    )
    prefix_matches = tiled_join(
        prefixes, prefixes.withColumnRenamed("a", "b"), ["item"], "item_owners"
    )
    # A shared item cannot be more frequent than either owner's excluded item, so look up only the rarer of the two.
    candidates = (
        prefix_matches.filter("a.owner < b.owner")
        .groupBy("a", "b")
        .count()
        .selectExpr(
            "*",
            "if(a.held < b.held, b.owner, a.owner) AS owner",
            "least(a.held, b.held).item AS item",
        )
    )
    return (
        salted_join(materialize(candidates), with_frequency, ["owner", "item"], "left")
        .selectExpr(
            "a.owner AS owner_a",
            "b.owner AS owner_b",
            "count + int(item_owners IS NOT NULL) AS shared",
            "a.size AS size_a",
            "b.size AS size_b",
        )
        .filter("shared >= 2")
    )


def jaccard_similarity_join(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of owners whose Jaccard similarity is at least ``threshold``, which must be positive.

    Returns ``owner_a``, ``owner_b``, ``shared`` and ``jaccard``, with ``owner_a < owner_b``.
    """
    num = threshold.numerator
    denom = threshold.denominator
    bucket_expr = f"floor(log2(item_owners)) * {STEPS_PER_RARITY} + pmod(xxhash64(item), {STEPS_PER_RARITY})"
    bucketed = _with_item_owners(memberships).selectExpr("*", f"{bucket_expr} AS step")
    owner_window = Window.partitionBy("owner")
    bucket_stats = (
        bucketed.groupBy("owner", "step")
        .count()
        .select(
            "owner",
            "step",
            F.sum("count").over(owner_window).alias("size"),
            F.sum("count").over(owner_window.orderBy(desc("step"))).alias("remaining"),
        )
    )
    shared_items = bucketed.filter("item_owners > 1")
    prefixes = bucket_stats.filter(f"remaining * {denom} >= size * {num}")
    prefixes = materialize(shared_items.join(prefixes, ["owner", "step"]))

    # Positional filter: from their rarest shared item on, both sets need enough items left to reach the threshold.
    large_side = prefixes.select(
        "item", "item_owners", struct("size", "owner", "remaining").alias("large")
    )
    small_side = large_side.withColumnRenamed("large", "small")
    small_side = small_side.filter(
        f"small.remaining * {num + denom} >= small.size * {2 * num}"
    )
    candidates = (
        tiled_join(small_side, large_side, ["item"], "item_owners")
        .filter("(small.size, small.owner) < (large.size, large.owner)")
        .filter(
            f"least(small.remaining, large.remaining) * {num + denom} >= (small.size + large.size) * {num}"
        )
        .selectExpr(
            "small.owner AS owner",
            "large.owner AS other",
            "small.size + large.size AS both_sizes",
        )
        .distinct()
    )

    items = shared_items.select("owner", "item")
    candidate_items = salted_join(items, materialize(candidates), ["owner"])
    hot_items = find_hot_keys(items, ["item"])
    matches = salted_join(
        candidate_items,
        items.withColumnRenamed("owner", "other"),
        ["other", "item"],
        "semi",
        hot_items,
    )
    return (
        matches.groupBy("owner", "other", "both_sizes")
        .agg(count("*").alias("shared"))
        .filter(f"shared * {denom} >= (both_sizes - shared) * {num}")
        .selectExpr(
            "least(owner, other) AS owner_a",
            "greatest(owner, other) AS owner_b",
            "shared",
            "shared / (both_sizes - shared) AS jaccard",
        )
    )


def find_single_edit_pairs(texts: DataFrame, swaps: bool = False) -> DataFrame:
    """Given distinct ``(block, text)`` rows, return the pairs within each block at an edit distance of exactly 1.

    Returns ``block``, ``text_a`` and ``text_b``, with ``text_a < text_b``. With ``swaps``, a transposition of two
    adjacent characters also counts as one edit.

    Two such strings become equal when at most one character is deleted from each (Bocek, Hunt and Stiller,
    2007), so these deletion variants are the join key. The number of strings that can share a variant depends on
    the alphabet and the string length, but not on the block size.
    """
    variants = texts.selectExpr(
        "block", "text", "explode(sequence(0, length(text))) AS kept"
    ).selectExpr(
        "block",
        "text",
        "xxhash64(block, concat(left(text, kept), substr(text, kept + 2))) AS variant",
    )
    is_match = (
        is_one_edit_apart(col("text_a"), col("text_b"))
        if swaps
        else levenshtein("text_a", "text_b", 1) == 1
    )
    return (
        variants.withColumnRenamed("text", "text_a")
        .join(
            variants.withColumnRenamed("text", "text_b").hint("merge"),
            ["variant", "block"],
        )
        .filter(expr("text_a < text_b") & is_match)
        .select("block", "text_a", "text_b")
        .distinct()
    )


def _with_item_owners(memberships: DataFrame) -> DataFrame:
    memberships = materialize(memberships)
    item_frequencies = memberships.groupBy("item").agg(count("*").alias("item_owners"))
    return materialize(salted_join(memberships, item_frequencies, ["item"]))
