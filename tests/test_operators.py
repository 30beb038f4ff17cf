"""Tests comparing the generic operators with brute-force results on small random inputs that include edge cases."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr

from almoner.operators import graph, quality, similarity, skew
from almoner.operators.ranking import with_quantile_scores
from almoner.operators.runs import collapse_runs, with_previous_row
from almoner.session import session_settings
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import table

EDGE_SCHEMA = "source string, target string"


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def timelines(chance):
    """Return a mapping from each key to its ``(time, state)`` rows, sorted by time."""
    states = {
        "busy": [None, "a", "a", "a", "a", "b"],
        "steady": ["a"],
        "unknown": [None],
    }
    rows_by_key = {
        key: [
            (time, chance.choice(options))
            for time in sorted(chance.sample(range(300), 150))
        ]
        for key, options in states.items()
    }
    return {**rows_by_key, "single": [(5, "a")]}


@pytest.fixture
def events(spark, timelines):
    rows = ((key, *row) for key, timeline in timelines.items() for row in timeline)
    return table(spark, "key string, time int, state string", rows)


@pytest.fixture
def sets(chance):
    """Return groups of small, near-duplicate sets, most of which contain the same high-frequency item."""
    sets_by_owner = {}
    for group in range(25):
        items = chance.sample(range(60), chance.choice([1, 2, 3, 5, 9, 20]))
        for variant in range(4):
            subset = {f"i{item}" for item in items if chance.random() < 0.8}
            sets_by_owner[f"s{group}.{variant}"] = (
                subset | {"common"} if variant or not subset else subset
            )
    return sets_by_owner


@pytest.fixture
def memberships(spark, sets, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 7)
    return table(
        spark,
        "owner string, item string",
        ((owner, item) for owner in sets for item in sets[owner]),
    )


@pytest.mark.parametrize("block_length", [1, 8, 1000])
def test_collapse_runs_is_independent_of_block_length(events, timelines, block_length):
    expected = []
    for key, timeline in timelines.items():
        runs = [
            list(rows)
            for _, rows in itertools.groupby(timeline, key=lambda row: row[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, *run[0], end_time, len(run)) for run, end_time in zip(runs, end_times)
        ]
    assert_rows_equal(
        collapse_runs(
            events, ["key"], "time", ["state"], expr(f"time DIV {block_length}")
        ),
        expected,
    )


@pytest.mark.parametrize("blocks", ["1", "7", "60"])
def test_previous_row_is_independent_of_partition_count(
    spark, as_if_large, events, timelines, blocks
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": blocks},
    ):
        result_df = with_previous_row(events, ["key"], ["time"])
    expected = [
        (key, time, *previous_row)
        for key, timeline in timelines.items()
        for (time, _), previous_row in zip(timeline, [(None, None), *timeline])
    ]
    assert_rows_equal(result_df.select("key", "time", "previous.*"), expected)


@pytest.mark.parametrize("count", [1, 7, 200])
def test_quantile_scores_count_strictly_lower_values(spark, chance, count):
    values = [
        Decimal(chance.choice([0, 2500, chance.randrange(-200_000, 900_000)])) / 100
        for _ in range(count)
    ]
    scored_df = with_quantile_scores(
        table(spark, "amount decimal(28,2)", zip(values)), {"score": col("amount")}, 5
    )
    assert_rows_equal(
        scored_df,
        [
            (value, 1 + 5 * sum(other < value for other in values) // count)
            for value in values
        ],
    )


def test_overlapping_sets_match_brute_force(memberships, sets):
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    assert_rows_equal(similarity.find_overlapping_sets(memberships), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_jaccard_similarity_join_matches_brute_force(memberships, sets, threshold):
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert expected
    assert_rows_equal(
        similarity.jaccard_similarity_join(memberships, threshold), expected
    )


def test_single_edit_pairs_match_brute_force(spark):
    def is_single_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    alphabet = "aé\N{BICYCLE}"
    texts = sorted(
        "".join(letters)
        for size in range(5)
        for letters in itertools.product(alphabet, repeat=size)
    )
    rows = [("here", text) for text in texts] + [("elsewhere", "a")]
    expected = [
        ("here", a, b)
        for a, b in itertools.combinations(texts, 2)
        if is_single_edit(a, b)
    ]
    assert_rows_equal(
        similarity.find_single_edit_pairs(
            table(spark, "block string, text string", rows)
        ),
        expected,
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(200)]
    star = [(f"star {n}", "star hub") for n in range(100)] * 2
    ring = [(f"ring {n}", f"ring {(n + 1) % 5}") for n in range(5)] + [
        ("ring 0", "ring 0"),
        ("ring 1", None),
    ]
    members = defaultdict(list)
    for node, component in graph.connected_components(
        table(spark, EDGE_SCHEMA, chain + star + ring)
    ).collect():
        members[component].append(node.split()[0])
    assert sorted(members.values()) == [["chain"] * 201, ["ring"] * 5, ["star"] * 101]


def test_connected_components_contracts_star_graphs_in_two_passes(spark, monkeypatch):
    contraction_spy = Mock(wraps=graph._lowest_neighbours)
    monkeypatch.setattr(graph, "_lowest_neighbours", contraction_spy)
    components_df = graph.connected_components(
        spark.range(20_000).selectExpr("id % 10 AS source", "id AS target")
    )
    assert_rows_equal(
        components_df.groupBy("component", col("node") % 10).count().select("count"),
        [(2000,)] * 10,
    )
    assert components_df.select("component").distinct().count() == 10
    assert contraction_spy.call_count == 2


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, chance, iterations):
    weights = {
        (f"n{chance.randrange(15)}", f"n{chance.randrange(5, 30)}"): chance.randrange(
            1, 9
        )
        for _ in range(70)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    edges_df = table(
        spark,
        f"{EDGE_SCHEMA}, weight int",
        ((*edge, weight) for edge, weight in weights.items()),
    )
    assert_rows_equal(
        graph.weighted_page_rank(edges_df, iterations, 0.85).select("node", "score"),
        scores.items(),
    )


def test_nearest_roots_match_bfs_on_deep_graph_with_ties_and_cycles(spark, chance):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(300)]
    edges += [
        (f"n{n}", f"n{n + chance.choice([-9, -1, 2, 3])}")
        for n in chance.sample(range(10, 290), 40)
    ]
    edges += [
        ("root b", "n0"),
        ("root c", "n0"),
        ("root a", "detour"),
        ("detour", "n1"),
        ("root d", "n30"),
    ]
    edges += [("ring x", "ring y"), ("ring y", "ring x"), ("ring y", "n200")]
    nodes = {node for edge in edges for node in edge}
    frontier = {node: node for node in nodes - {target for _, target in edges}}
    visited, depth = {}, 0
    while frontier:
        visited.update({node: (depth, root) for node, root in frontier.items()})
        candidates = [
            (target, frontier[source])
            for source, target in edges
            if source in frontier and target not in visited
        ]
        frontier, depth = dict(sorted(candidates, reverse=True)), depth + 1
    assert depth > 200
    expected = [(node, *visited.get(node, (None, None))) for node in nodes]
    assert_rows_equal(
        graph.find_nearest_roots(table(spark, EDGE_SCHEMA, edges)), expected
    )


def test_profile_columns_computes_stats_without_expanding_rows(spark):
    rows = [
        ("é", 1, None),
        ("é", 1, None),
        ("abc", None, None),
        ("", 2, None),
        (None, 2, None),
    ]
    df = spark.createDataFrame(rows, "value string, count int, `opt.in` string")
    profiles_df = quality.profile_columns(df)
    assert "Expand" not in get_physical_plan(profiles_df)
    assert_rows_equal(
        profiles_df,
        [("value", 5, 1, 3, 5), ("count", 5, 1, 2, None), ("opt.in", 5, 5, 0, 0)],
    )
    assert_rows_equal(
        quality.profile_columns(df.select("value").limit(0)), [("value", 0, 0, 0, 0)]
    )
