"""Near-duplicate document clustering with Order MinHash and banded alignment.

1. Documents with the same words are collapsed into one node, so exact duplicates add only one sketch to a bucket.
2. Nodes that share a signature form a bucket. Each is compared with the bucket's pivot rather than with all members.
3. If a node does not match the pivot, its bucket may contain undiscovered edges. An exact prefix filter assigns the
   bucket's nodes to finer blocks, each with its own pivot, which separates texts that share only boilerplate.
4. Nodes that still do not match are compared with the block members in other clusters that could match them.
   A cluster with many members in the block is first grouped by distance from its centre. One alignment with that
   centre then prunes whole groups by the triangle inequality, which avoids a cross join of two large clusters.

Two similar nodes that share a bucket therefore always end up in the same cluster, and bucket size is never capped.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    ln,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from almoner.llm.identity import (
    DOC_KEY_COLUMNS,
    NULL_ID,
    select_keyed_rows,
    select_keyed_texts,
    join_on_doc_key,
)
from almoner.llm.order_minhash import OrderMinHash
from almoner.llm.tasks import batch_udf, eager_shuffle_cleanup, with_struct_fields
from almoner.operators.bloom import split_by_bloom_filter
from almoner.operators.graph import connected_components
from almoner.operators.reshape import with_column_computed_once, union_all
from almoner.operators.skew import HotKeys, find_hot_keys, salted_join, sample_hot_keys
from almoner.sources.scratch import materialize, materialize_result

SKETCH_SCHEMA = "struct<content: binary, signatures: array<bigint>>"

# A block is keyed by a shingle and a length bucket. Lengths within a bucket differ by at most this ratio.
BLOCK_KEYS = ["shingle", "length_class"]
LENGTH_BUCKET_RATIO = 1.02

# A component with more than this many members in one block is a large group and is pruned by distance.
BLOCK_COMPONENT_KEYS = [*BLOCK_KEYS, "component"]
CROWD_MEMBERS = 16


def cluster_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of similar documents.

    Texts without words match only if they are equal, and a null text equals an empty one. Repeated rows are treated
    like any other duplicates. A null id sorts last, so it identifies a cluster only if the cluster has no other id.
    """
    id_exprs = (
        f"nullif({column}, {NULL_ID}) AS {name}"
        for column, name in (("id", "doc_id"), ("keeper.id", "class_id"))
    )
    return _assign_representatives(documents, minhash).selectExpr(*id_exprs)


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster: the one with the smallest ``doc_id``.

    Ties are broken by the lowest text hash, then the lowest row hash. Few rows other than duplicates are shuffled.
    """
    is_representative = bool_and(struct(*DOC_KEY_COLUMNS) == col("keeper")).alias(
        "stays"
    )
    key_stats = (
        _assign_representatives(documents, minhash)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(is_representative, count("*").alias("repeats"))
    )
    duplicates = materialize(key_stats.filter("repeats > 1 OR NOT stays"))
    possible_duplicates, unique_rows = split_by_bloom_filter(
        select_keyed_rows(documents), duplicates, "id"
    )
    retained_rows = join_on_doc_key(
        possible_duplicates, duplicates.filter("NOT stays"), "anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
            xxhash64(col("row").cast("string"))
        )
    )
    deduplicated = retained_rows.withColumn("copy", row_number).filter("copy = 1")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _assign_representatives(documents: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each row's document key, with the key of its cluster's representative as ``keeper``."""

    def compute() -> DataFrame:
        texts = select_keyed_texts(documents)
        sketches = materialize(
            with_struct_fields(
                texts, batch_udf(minhash.sketch, SKETCH_SCHEMA)("text")
            ).drop("text")
        )
        distinct_contents = sketches.groupBy("content").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "signatures")).alias("first")
        )
        nodes = materialize(
            distinct_contents.select(
                monotonically_increasing_id().alias("node"), "content", "first.*"
            )
        )

        labelled = _with_component(
            nodes, _find_connected_components(texts, nodes, minhash)
        )
        labelled = materialize(
            labelled.select(
                "content", "component", struct(*DOC_KEY_COLUMNS).alias("first")
            )
        )
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        hot_components = sample_hot_keys(labelled, ["component"])
        by_content = salted_join(
            labelled, representatives, ["component"], hot=hot_components
        ).select("content", "keeper")
        return salted_join(sketches.drop("signatures"), by_content, ["content"]).drop(
            "content"
        )

    with eager_shuffle_cleanup(documents.sparkSession):
        return materialize_result(documents.sparkSession, compute)


def _find_connected_components(
    texts: DataFrame, nodes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to at least one other node."""
    entries = nodes.select("node", explode("signatures").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("members")
    )
    members = materialize(
        salted_join(entries, buckets.filter("members > 1"), ["bucket"])
    )
    candidates = _lookup_node_texts(
        nodes.join(members.select("node"), "node", "semi"), texts
    )

    bucket_edges = _verify_pairs(
        members.selectExpr("pivot AS source", "node AS target"), candidates, minhash
    )
    non_pivots = members.filter("members > 2 AND node <> pivot")
    unresolved_buckets = (
        non_pivots.join(bucket_edges.toDF("pivot", "node"), ["pivot", "node"], "anti")
        .select("bucket")
        .distinct()
    )
    # Bucket and block rows are so narrow that even a small table can be heavily skewed by near duplicates.
    unresolved_nodes = salted_join(
        members,
        unresolved_buckets,
        ["bucket"],
        "semi",
        sample_hot_keys(members, ["bucket"]),
    ).select("node")
    blocks = _assign_blocks(candidates.join(unresolved_nodes, "node", "semi"), minhash)
    block_edges = _verify_pairs(
        blocks.selectExpr("pivot AS source", "node AS target"), candidates, minhash
    )
    components = materialize(connected_components(union_all(bucket_edges, block_edges)))

    remaining_edges = _verify_pairs(
        _generate_unresolved_pairs(blocks, components, candidates, minhash),
        candidates,
        minhash,
    )
    if remaining_edges.isEmpty():
        return components
    for endpoint in ("source", "target"):
        remaining_edges = (
            _with_component(remaining_edges, components, endpoint)
            .withColumn(endpoint, col("component"))
            .drop("component")
        )
    merges = materialize(connected_components(remaining_edges))
    merged = _with_component(
        components.withColumnRenamed("component", "part"), merges, "part"
    ).drop("part")
    return union_all(merged, merges.join(components, "node", "anti"))


def _lookup_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node``. A Bloom filter keeps almost all other texts out of the shuffle."""
    node_keys = materialize(nodes.select("node", *DOC_KEY_COLUMNS))
    possible_matches, _ = split_by_bloom_filter(texts, node_keys, "id")
    return materialize(
        join_on_doc_key(possible_matches, node_keys)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("node", "text")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the distinct pairs that meet the similarity threshold, excluding self-pairs."""
    aligned = _aligned(
        pairs.filter("source <> target"),
        candidates,
        batch_udf(minhash.are_similar, "boolean"),
    )
    return materialize(aligned.filter("outcome").drop("outcome"))


def _aligned(
    pairs: DataFrame, candidates: DataFrame, align: Callable[[str, str], Column]
) -> DataFrame:
    """Compute each distinct pair's alignment ``outcome``. The last shuffle is by target to avoid skew on pivots."""
    pairs = joined = materialize(pairs.distinct())
    for endpoint in ("source", "target"):
        joined = salted_join(
            joined,
            candidates.toDF(endpoint, f"{endpoint}_text"),
            [endpoint],
            hot=find_hot_keys(pairs, [endpoint]),
        )
    return with_column_computed_once(
        joined, "outcome", align("source_text", "target_text")
    ).select("source", "target", "outcome")


def _assign_blocks(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Assign nodes to blocks so that every similar pair shares a block, and select a ``pivot`` for each block.

    This is prefix filtering. With shingles ordered from rarest to most frequent, the first one that two similar texts
    share must leave enough remaining shingles (``rest``) to reach the threshold. That bounds the length of the shorter
    text, so a node is assigned to that shingle's blocks only for the lengths that could still match it. ``is_home``
    marks the block for the node's own length, if that length is among them.
    """
    shingles = batch_udf(minhash.labelled_shingles, "array<bigint>")("text")
    shingle_sets = materialize(texts.select("node", shingles.alias("shingles")))
    occurrences = shingle_sets.select(
        "node", F.size("shingles").alias("size"), "shingles"
    )
    occurrences = occurrences.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared = salted_join(
        occurrences,
        occurrences.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = shared.withColumn("rest", F.row_number().over(frequency_window))

    size, remaining = col("size"), col("rest")
    min_length = ceil(size * minhash.length_ratio)
    max_length = least(size, floor(remaining / minhash.matched_share) - size)
    entries = materialize(
        ranked.filter(min_length <= max_length).select(
            "node", "size", "rest", "shingle"
        )
    )

    # A shingle has one block per length bucket, a few hundred at most, so join on shingle and then filter by length.
    home_entries = entries.filter(max_length == size).withColumn(
        "length_class", _length_bucket(size)
    )
    pivots = home_entries.groupBy(*BLOCK_KEYS).agg(
        _select_pivot("pivot"), F.min("size").alias("least_size")
    )
    assignments = (
        salted_join(
            entries, pivots, ["shingle"], hot=sample_hot_keys(entries, ["shingle"])
        )
        .filter(
            col("length_class").between(
                _length_bucket(min_length), _length_bucket(max_length)
            )
        )
        .filter(remaining >= minhash.matched_share * (size + col("least_size")))
        .withColumn(
            "is_home",
            (max_length == size) & (col("length_class") == _length_bucket(size)),
        )
    )
    return materialize(assignments.drop("least_size"))


def _generate_unresolved_pairs(
    blocks: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    minhash: OrderMinHash,
) -> DataFrame:
    """Pair each node outside its pivot's component (``stray``) with the block members that could still add an edge."""
    members = materialize(_with_component(blocks, components))
    hot = sample_hot_keys(members, BLOCK_KEYS)
    pivot_components = members.filter("node = pivot").select(
        *BLOCK_KEYS, col("component").alias("pivot_component")
    )
    unmatched = salted_join(members, pivot_components, BLOCK_KEYS, hot=hot).filter(
        "component <> pivot_component"
    )
    unmatched = materialize(
        unmatched.select(
            *BLOCK_KEYS,
            struct("node", "size", "rest", "is_home", "component").alias("stray"),
        )
    )
    could_add_edge = (col("component") != col("stray.component")) & (
        least("rest", "stray.rest") >= minhash.matched_share * expr("size + stray.size")
    )

    # A group takes its members' minimum size and maximum rest, so it passes the filter whenever any member would.
    large_groups = members.groupBy(*BLOCK_COMPONENT_KEYS).agg(
        _select_pivot("centre"),
        F.min("size").alias("size"),
        F.max("rest").alias("rest"),
        count("*").alias("count"),
    )
    large_groups = materialize(large_groups.filter(col("count") > CROWD_MEMBERS))
    pairs = salted_join(
        unmatched,
        salted_join(
            members,
            large_groups.select(*BLOCK_COMPONENT_KEYS),
            BLOCK_COMPONENT_KEYS,
            "anti",
            hot,
        ),
        BLOCK_KEYS,
        hot=hot,
    )
    probes = materialize(
        salted_join(unmatched, large_groups, BLOCK_KEYS, hot=hot)
        .filter(could_add_edge)
        .select(*BLOCK_COMPONENT_KEYS, "centre", "stray")
    )
    if not probes.isEmpty():
        pairs = union_all(
            pairs, _prune_members_by_distance(probes, members, hot, candidates, minhash)
        )
    pairs = pairs.filter(
        could_add_edge & expr("IF(size < stray.size, is_home, stray.is_home)")
    )
    return pairs.selectExpr(
        "least(node, stray.node) AS source", "greatest(node, stray.node) AS target"
    )


def _prune_members_by_distance(
    probes: DataFrame,
    members: DataFrame,
    hot: HotKeys,
    candidates: DataFrame,
    minhash: OrderMinHash,
) -> DataFrame:
    """Pair each node that probes a large group with the members that the triangle inequality cannot rule out."""
    group_members = salted_join(
        members,
        probes.select(*BLOCK_COMPONENT_KEYS, "centre").distinct(),
        BLOCK_COMPONENT_KEYS,
        hot=hot,
    )
    probes = probes.withColumn("node", col("stray.node"))
    centre_pairs = union_all(
        *(
            df.selectExpr("centre AS source", "node AS target")
            for df in (group_members, probes)
        )
    )
    distances = _aligned(
        centre_pairs, candidates, batch_udf(minhash.distances, "bigint")
    )
    distances = materialize(distances.toDF("centre", "node", "radius"))

    member_distances = materialize(group_members.join(distances, ["centre", "node"]))
    distance_groups = member_distances.groupBy(*BLOCK_COMPONENT_KEYS, "radius").agg(
        F.max("size").alias("size")
    )
    probes = probes.join(
        distances.withColumnRenamed("radius", "distance"), ["centre", "node"]
    )
    within_bound = expr("abs(distance - radius)") <= minhash.unmatched_share * expr(
        "size + stray.size"
    )
    candidate_groups = (
        salted_join(probes, distance_groups, BLOCK_COMPONENT_KEYS, hot=hot)
        .filter(within_bound)
        .select(*BLOCK_COMPONENT_KEYS, "radius", "stray")
    )
    return salted_join(
        member_distances, candidate_groups, [*BLOCK_COMPONENT_KEYS, "radius"], hot=hot
    )


def _select_pivot(name: str) -> Column:
    """Select the node with the fewest shingles rarer than the block's, as it is the most likely to match the others."""
    return expr("min(struct(size - rest, size, node)).node").alias(name)


def _with_component(
    df: DataFrame, components: DataFrame, node_column: str = "node"
) -> DataFrame:
    """Add the ``component`` of each node in ``node_column``. A node without edges is its own component."""
    joined = salted_join(
        df, components.withColumnRenamed("node", node_column), [node_column], "left"
    )
    return joined.withColumn("component", coalesce("component", node_column))


def _length_bucket(size: Column) -> Column:
    return floor(ln(size) / math.log(LENGTH_BUCKET_RATIO))
