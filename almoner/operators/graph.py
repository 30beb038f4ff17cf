"""Graph algorithms implemented as joins and aggregations on an edge table with ``source`` and ``target`` columns.

Intermediate results are checkpointed to shared storage, so losing an executor only repeats the current step.
Joins on nodes are salted to handle skew, so a node with a third of all edges is spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from almoner.operators.reshape import union_all
from almoner.operators.skew import HotKeys, find_hot_keys, salted_join
from almoner.sources.scratch import materialize

# Number of hops per query plan. Higher values reduce writes; lower values keep query planning cheap.
HOPS_PER_CHECKPOINT = 5

# From this depth on, a search doubles its walk length if the walk count stays within the total or per-edge limit.
DEEP_SEARCH_THRESHOLD = 15
SMALL_WALK_COUNT = 1_000_000
MAX_WALKS_PER_EDGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected edge table with its connected ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash until no edges remain. The graph shrinks by a constant factor per iteration, so even
    a single long chain takes a logarithmic number of iterations.

    Each hash function is used for two iterations. After the first, the hub of a star has the lowest hash of
    all its nodes, so every leaf merges into it in the second, regardless of the number of leaves.
    """
    contractions = []
    edges = materialize(edges.filter("source <> target"))
    while not edges.isEmpty():
        contractions.append(
            materialize(_lowest_neighbours(edges, seed=len(contractions) // 2))
        )
        relabelled = _relabel_nodes(edges, ["source", "target"], contractions[-1])
        canonical_edges = relabelled.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(canonical_edges.filter("source <> target").distinct())

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("source AS node", "target AS component")
    )
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, ["component"], labels)
    return labels


def weighted_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's ``in_degree`` and its ``score`` after a fixed number of PageRank iterations.

    ``edges`` must have one row per node pair, with a positive ``weight``. Sinks (nodes with no outgoing edges)
    distribute their score across all nodes.

    Each iteration gives every node the same base score and propagates earlier scores by one hop. A node's
    score is therefore a sum over walk lengths: the weight of the walks ending at that node times the base
    score of the iteration in which they began. Walk weights are computed first, and the base scores are then
    derived from one total per length. This avoids a global aggregation per iteration, and all but the last
    hop use only the edges between non-sink nodes, often a small part of the graph.
    """
    edges = materialize(edges)
    hot_keys = find_hot_keys(edges, ["source"])
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0, target, NULL, 1) AS (node, weight, incoming)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"), F.sum("incoming").alias("in_degree")
        )
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.selectExpr("node", "double(NULL) AS score", "in_degree")
    non_sinks = nodes.filter("out_weight IS NOT NULL").selectExpr(
        "node AS source", "out_weight"
    )
    transitions = salted_join(edges, non_sinks, ["source"], hot=hot_keys).selectExpr(
        "source", "target", f"{damping}D * double(weight) / double(out_weight) AS share"
    )
    walk_weights = _sum_walk_weights(
        _drop_edges_to_sinks(transitions, non_sinks),
        non_sinks,
        iterations - 1,
        hot_keys,
    )

    mass_by_length = dict(walk_weights.groupBy("length").sum("mass").collect())
    base_scores = [1 / node_count]  # Most recent iteration first.
    for _ in range(iterations):
        propagated_mass = sum(
            base * mass_by_length.get(length, 0)
            for length, base in enumerate(base_scores)
        )
        base_scores.insert(0, (1 - damping * propagated_mass) / node_count)
    final_base, *earlier_bases = base_scores

    source_score = F.sum(col("mass") * lit(earlier_bases)[col("length")])
    incoming_mass = _propagate_mass(
        transitions,
        walk_weights.groupBy("source").agg(source_score.alias("mass")),
        hot_keys,
    )
    scored = nodes.join(
        incoming_mass.withColumnRenamed("source", "node"), "node", "left"
    )
    return scored.select(
        "node", (coalesce("mass", lit(0.0)) + final_base).alias("score"), "in_degree"
    )


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Find each node's nearest ``root`` (a node with no incoming edges) and its ``depth`` below that root.

    Ties go to the smallest root, and both columns are null for unreachable nodes. The breadth-first search
    has no depth limit. It runs on the nodes that have outgoing edges; sinks are reached in one final hop.

    Deep searches use path doubling: edges are replaced by walks of twice the length, provided the walk count
    stays manageable. Each hop then advances the frontier by several depths, so a long chain takes logarithmic time.
    """
    edges = materialize(edges.filter("source <> target").distinct())
    endpoints = edges.selectExpr(
        "stack(2, source, false, target, true) AS (node, incoming)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            expr("any(incoming) AS receives"), expr("any(NOT incoming) AS sends")
        )
    )
    roots = nodes.filter("NOT receives").selectExpr(
        "node AS source", "0 AS depth", "node AS root"
    )
    inner_edges = _drop_edges_to_sinks(
        edges, nodes.filter("sends").selectExpr("node AS source")
    )

    visited, frontier, current_depth = roots, roots, 0
    walks, walk_length = inner_edges, 1
    while True:
        hot_keys = find_hot_keys(walks, ["source"])
        visits = [visited]
        for _ in range(HOPS_PER_CHECKPOINT):
            frontier = _min_depth_visits(
                _expand_frontier(walks, walk_length, frontier, hot_keys)
            )
            visits.append(frontier)
        visited = materialize(_min_depth_visits(union_all(*visits)))
        current_depth = current_depth + walk_length * HOPS_PER_CHECKPOINT
        if visited.filter(col("depth") == current_depth).isEmpty():
            break
        if current_depth >= DEEP_SEARCH_THRESHOLD and _can_double_walks(
            walks, inner_edges
        ):
            walks = _double_walks(walks)
            walk_length = 2 * walk_length
        frontier = visited.filter(col("depth") > current_depth - walk_length)

    reachable = _min_depth_visits(
        union_all(
            roots, _expand_frontier(edges, 1, visited, find_hot_keys(edges, ["source"]))
        )
    )
    return nodes.select("node").join(
        reachable.withColumnRenamed("source", "node"), "node", "left"
    )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the lowest hash among itself and its neighbours."""
    rank_exprs = (
        f"struct(xxhash64({seed}, {column}) AS rank, {column} AS id)"
        for column in ("source", "target")
    )
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"least({', '.join(rank_exprs)}) AS lower",
    )
    return endpoints.groupBy("node").agg(expr("min(lower).id AS component"))


def _relabel_nodes(df: DataFrame, columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``columns`` with their ``component`` from ``labels``, leaving unmatched nodes unchanged."""
    relabelled = df
    for column in columns:
        lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
        relabelled = salted_join(
            relabelled, lookup, [column], "left", find_hot_keys(df, [column])
        )
        relabelled = relabelled.withColumn(column, coalesce("_label", column)).select(
            *df.columns
        )
    return relabelled


def _drop_edges_to_sinks(edges: DataFrame, non_sinks: DataFrame) -> DataFrame:
    return _materialize_edges(
        salted_join(edges, non_sinks.selectExpr("source AS target"), ["target"], "semi")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    # Joins infer this filter. Applying it up front gives every use of a hop the same plan, so Spark computes it once.
    return materialize(edges).filter("source IS NOT NULL AND target IS NOT NULL")


def _sum_walk_weights(
    transitions: DataFrame, non_sinks: DataFrame, longest: int, hot_keys: HotKeys
) -> DataFrame:
    """Sum the weights of the walks ending at each node, for each ``length`` from 0 to ``longest``."""
    masses = non_sinks.selectExpr("source", "1D AS mass")
    result_dfs = [masses.selectExpr("*", "0 AS length")]
    for batch_start in range(1, longest + 1, HOPS_PER_CHECKPOINT):
        lengths = range(batch_start, longest + 1)[:HOPS_PER_CHECKPOINT]
        batch_dfs = []
        for length in lengths:
            masses = _propagate_mass(transitions, masses, hot_keys)
            batch_dfs.append(masses.selectExpr("*", f"{length} AS length"))
        result_dfs.append(materialize(union_all(*batch_dfs)))
        masses = result_dfs[-1].filter(f"length = {lengths[-1]}").drop("length")
    return union_all(*result_dfs)


def _propagate_mass(
    transitions: DataFrame, masses: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    by_target = salted_join(transitions, masses, ["source"], hot=hot_keys).groupBy(
        col("target").alias("source")
    )
    return by_target.agg(expr("sum(mass * share) AS mass"))


def _expand_frontier(
    walks: DataFrame, walk_length: int, frontier: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    joined = salted_join(walks, frontier, ["source"], hot=hot_keys)
    return joined.selectExpr(
        "target AS source", f"depth + {walk_length} AS depth", "root"
    )


def _min_depth_visits(visits: DataFrame) -> DataFrame:
    nearest = visits.groupBy("source").agg(expr("min(struct(depth, root)) AS first"))
    return nearest.selectExpr("source", "first.depth", "first.root")


def _can_double_walks(walks: DataFrame, edges: DataFrame) -> bool:
    """Check whether doubling stays within the walk limits, using node degrees to count walks without building them."""
    endpoints = walks.selectExpr(
        "stack(2, source, 0D, 1D, target, 1D, 0D) AS (node, incoming, outgoing)"
    )
    walks_per_node = endpoints.groupBy("node").agg(
        expr("sum(incoming) * sum(outgoing) AS walks")
    )
    walk_count = walks_per_node.agg(F.sum("walks")).first()[0] or 0
    return (
        walk_count <= SMALL_WALK_COUNT
        or walk_count <= MAX_WALKS_PER_EDGE * edges.count()
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    left = walks.withColumnRenamed("target", "middle")
    right = walks.withColumnRenamed("source", "middle")
    joined = salted_join(
        left, right, ["middle"], hot_right=find_hot_keys(right, ["middle"])
    )
    return _materialize_edges(
        joined.select("source", "target").filter("source <> target").distinct()
    )
