"""Tests for funder recommendations: candidate eligibility, data leakage and recall on held-out grants."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from almoner.operators.ranking import with_global_row_number
from almoner.plans.nonprofits import leads
from almoner.plans.nonprofits.circles import FundingNetwork
from almoner.plans.nonprofits.jobs import (
    RECOMMENDATION_CUTOFF_DATE,
    funder_recommendations,
)
from almoner.session import session_settings
from almoner.sources.scratch import materialize
from almoner.sources.tables import source_scan
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.datasets import raw_table, table, write_tables


def split_funders_at_cutoff(spark, data_dir):
    """Return each organisation's funders before ``RECOMMENDATION_CUTOFF_DATE``, and those on or after it."""
    past, future = defaultdict(set), defaultdict(set)
    for grant in (
        source_scan(spark, data_dir, "org_grants")
        .filter("org_id <> funder_id")
        .collect()
    ):
        if grant.awarded_on:
            (past if grant.awarded_on < RECOMMENDATION_CUTOFF_DATE else future)[
                grant.org_id
            ].add(grant.funder_id)
    return dict(past), dict(future)


def get_candidate_funders(past):
    funders = set().union(*past.values())
    return {org: funders - existing - {org} for org, existing in past.items()}


def assert_complete_and_ranked(rows, past):
    ranks_by_org = defaultdict(list)
    candidates = get_candidate_funders(past)
    for row in sorted(rows, key=lambda row: (-row.score, row.funder_id)):
        assert row.funder_id in candidates[row.org_id]
        ranks_by_org[row.org_id].append(row.lead_rank)
    assert ranks_by_org == {
        org: list(range(1, min(10, len(ids)) + 1))
        for org, ids in candidates.items()
        if ids
    }
    assert len({(row.org_id, row.funder_id) for row in rows}) == len(rows)


@pytest.fixture(scope="module")
def sample_leads(spark, sample_dir):
    result = funder_recommendations(spark, sample_dir)
    assert "Partial" in get_physical_plan(
        result
    ) and "CartesianProduct" not in get_physical_plan(result)
    return result.collect()


def test_every_recipient_gets_ten_leads_and_recall_is_at_least_half(
    spark, sample_dir, sample_leads
):
    past, future = split_funders_at_cutoff(spark, sample_dir)
    assert_complete_and_ranked(sample_leads, past)
    holdout = {
        (org, funder)
        for org, ids in get_candidate_funders(past).items()
        for funder in ids & future.get(org, set())
    }
    assert (
        len(holdout & {(row.org_id, row.funder_id) for row in sample_leads})
        >= 0.5 * len(holdout)
        > 0
    )


def test_leads_ignore_row_order_and_future_or_undated_grants(
    spark, sample_dir, sample_leads, tmp_path
):
    past = (
        source_scan(spark, sample_dir, "org_grants")
        .filter(col("awarded_on") < RECOMMENDATION_CUTOFF_DATE)
        .orderBy("amount")
    )
    result = funder_recommendations(spark, write_tables(tmp_path, org_grants=past))
    assert sorted(result.collect()) == sorted(sample_leads)


def test_recipient_with_few_candidates_gets_all_remaining_funders(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(leads, "FUNDERS_PER_PART", 7)
    edges = [("f00", f"f{i:02d}") for i in range(1, 40)] + [
        (f"o{i}", "f01") for i in range(30)
    ]
    edges += [
        ("lone", "f98"),
        ("lone", "f99"),
        ("lone", "f00"),
        ("self", "self"),
        (None, "f97"),
        ("none", None),
    ]
    grants = raw_table(
        spark,
        "org_grants",
        "org_id funder_id awarded_on",
        [(*edge, "2020-01-01") for edge in edges],
    )
    data_dir = write_tables(tmp_path, org_grants=grants)
    rows = funder_recommendations(spark, data_dir).collect()
    assert_complete_and_ranked(rows, split_funders_at_cutoff(spark, data_dir)[0])
    assert sorted(
        (row.lead_rank, row.funder_id) for row in rows if row.org_id == "f00"
    ) == [(1, "f98"), (2, "f99")]


def make_grants_df(spark, edges):
    return raw_table(
        spark,
        "org_grants",
        "org_id funder_id awarded_on",
        [(*edge, "2020-01-01") for edge in edges],
    )


def score_all_candidates(histories, communities):
    """Compute brute-force reference scores for every organisation and candidate funder."""
    degrees = Counter(funder for history in histories.values() for funder in history)
    volumes = Counter(communities[funder] for funder in degrees.elements())

    def score(history, candidate):
        affinity = (
            sum(communities[f] == communities[candidate] for f in history)
            / len(history)
            / volumes[communities[candidate]]
        )
        return degrees[candidate] * (
            leads.LOYALTY * affinity + (1 - leads.LOYALTY) / degrees.total()
        )

    return {
        org: {f: score(history, f) for f in degrees if f not in history}
        for org, history in histories.items()
    }


@pytest.mark.parametrize(
    ("funders", "part_size"),
    [(300, 10_000), (70, 5)],
    ids=["sparse", "dense and in parts"],
)
def test_leads_match_brute_force_top_ten(
    spark, warehouse, monkeypatch, funders, part_size
):
    monkeypatch.setattr(leads, "FUNDERS_PER_PART", part_size)
    rng = Random(1)
    funder_ids = [f"f{i:03d}" for i in range(funders)]
    histories = {f"o{i}": rng.sample(funder_ids, rng.randint(2, 20)) for i in range(40)}
    grants = make_grants_df(
        spark,
        [(org, funder) for org, history in histories.items() for funder in history],
    )
    rows = leads.recommend_funders(
        warehouse, grants, RECOMMENDATION_CUTOFF_DATE, 10
    ).collect()
    communities = dict(
        warehouse.read(leads.MODEL_TABLE).select("funder_id", "circle").collect()
    )
    for org, scores in score_all_candidates(histories, communities).items():
        actual = {row.funder_id: row.score for row in rows if row.org_id == org}
        assert actual == pytest.approx({funder: scores[funder] for funder in actual})
        assert sorted(actual.values()) == pytest.approx(sorted(scores.values())[-10:])


def test_communities_are_detected_despite_hub_and_candidates_scale_linearly(spark):
    rng, candidate_counts = Random(2), []
    for num_causes in (20, 80):
        orgs = [
            (cause, f"o{cause}-{i}") for cause in range(num_causes) for i in range(15)
        ]
        edges = [
            (org, f"{cause}/{i}")
            for cause, org in orgs
            for i in rng.sample(range(6), 3)
        ]
        edges += [(org, "hub/") for _, org in orgs]
        network = FundingNetwork(
            materialize(table(spark, "org_id string, funder_id string", edges))
        )
        funders = network.funder_circles()
        pairs = {
            (row.funder_id.partition("/")[0], row.circle)
            for row in funders.collect()
            if row.funder_id != "hub/"
        }
        assert len(pairs) == len({community for _, community in pairs}) == num_causes
        candidate_counts.append(leads.candidates(network, funders, 10).count())
    assert candidate_counts[1] < 4.2 * candidate_counts[0]


def test_empty_input_returns_no_leads(spark, empty_dir):
    result = funder_recommendations(spark, empty_dir)
    assert result.dtypes == [
        ("org_id", "string"),
        ("funder_id", "string"),
        ("lead_rank", "int"),
        ("score", "double"),
    ]
    assert result.isEmpty()


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(spark.range(500), "position", desc("id"))
    assert_rows_equal(numbered, [(i, 500 - i) for i in range(500)])
