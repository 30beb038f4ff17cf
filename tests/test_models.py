"""Tests for ML and approximate jobs: holdout accuracy, data leakage, and valid output on messy or empty data."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from almoner.expected import load_sql
from almoner.plans.campaigns import response_model
from almoner.plans.campaigns.jobs import approx_campaign_reach, campaign_response_model
from almoner.plans.contacts import linkage
from almoner.plans.contacts.jobs import learned_person_linkage, signup_contact_match
from almoner.plans.crm.staging import StagedCrm
from almoner.plans.donors import forecasts
from almoner.plans.donors import jobs as donors
from almoner.plans.skills.estimates import estimate_levels
from almoner.plans.skills.jobs import skill_level_estimates
from almoner.plans.stations import forecast
from almoner.plans.stations.jobs import station_availability_forecast
from almoner.sources.tables import source_scan
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.datasets import table

# (job, predicted column, condition every prediction must satisfy, reference query for the remaining columns)
ML_JOBS = [
    (campaign_response_model, "score", "BETWEEN 0 AND 1", "newest_asks"),
    (donors.donor_lapse_model, "score", "BETWEEN 0 AND 1", "lapse_outcomes"),
    (
        donors.donor_value_forecast,
        "predicted_amount",
        "BETWEEN 0 AND 1e9",
        "giving_outcomes",
    ),
    (donors.donor_segments, "segment", "BETWEEN 0 AND 4", "segment_measures"),
    (donors.approx_giving_quantiles, "approx_amount", "> 0", "gift_counts_by_year"),
    (approx_campaign_reach, "approx_contacts", ">= 0", "member_rows_by_grain"),
    (skill_level_estimates, "estimate", "BETWEEN 0 AND 4", "levels_to_estimate"),
    (station_availability_forecast, "predicted_bikes", ">= 0", "readings_to_forecast"),
]
parametrize_ml_jobs = pytest.mark.parametrize(
    ("job", "column", "rule", "rest"),
    ML_JOBS,
    ids=[job.__name__ for job, *_ in ML_JOBS],
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_ml_jobs
@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_messy_or_empty_input_returns_expected_rows_in_range(
    spark, request, tables, job, column, rule, rest
):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(column), load_sql(rest), data_dir)
    assert result_df.where(f"({column} {rule}) IS NOT TRUE").isEmpty()


def test_response_model_meets_holdout_auc_without_leakage(spark, warehouse, sample_dir):
    scored_df = campaign_response_model(spark, sample_dir)
    scored_pdf = scored_df.toPandas()
    assert area_under_curve(scored_pdf.responded, scored_pdf.score) >= 0.66

    crm = StagedCrm(spark, sample_dir)
    flipped_label = expr(
        "if(year(created_date) < 2024, has_responded, NOT has_responded)"
    )
    members_df = crm.members.withColumn("has_responded", flipped_label)
    train_gifts_df = crm.opportunities.where("year(close_date) < 2024")
    rescored_df = response_model.score_solicitations(
        warehouse, crm.campaigns, members_df, train_gifts_df, 2024
    )
    assert_rows_equal(rescored_df.drop("responded"), scored_df.drop("responded"))


def test_lapse_model_meets_holdout_auc_without_leakage(spark, warehouse, sample_dir):
    scored_df = donors.donor_lapse_model(spark, sample_dir)
    scored_pdf = scored_df.toPandas()
    assert area_under_curve(scored_pdf.lapsed, scored_pdf.score) >= 0.62

    train_df = StagedCrm(spark, sample_dir).opportunities.where(
        "year(close_date) < 2024"
    )
    assert_rows_equal(
        forecasts.score_lapse_risk(warehouse, train_df, 2024).drop("lapsed"),
        scored_df.drop("lapsed"),
    )


def test_value_forecast_tracks_actual_giving_without_leakage(
    spark, warehouse, sample_dir
):
    forecast_df = donors.donor_value_forecast(spark, sample_dir)
    amounts_pdf = forecast_df.drop("contact_id").toPandas().astype(float)
    assert (
        amounts_pdf.actual_amount.rank().corr(amounts_pdf.predicted_amount.rank())
        >= 0.25
    )
    assert (
        0.5 <= amounts_pdf.predicted_amount.sum() / amounts_pdf.actual_amount.sum() <= 2
    )

    train_df = StagedCrm(spark, sample_dir).opportunities.where(
        "year(close_date) < 2024"
    )
    train_only_forecast_df = forecasts.forecast_donor_value(warehouse, train_df, 2024)
    assert_rows_equal(
        train_only_forecast_df.drop("actual_amount"), forecast_df.drop("actual_amount")
    )


def test_donor_segments_are_compact_and_converged(spark, sample_dir):
    segments_pdf = donors.donor_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        segments_pdf[["days_since_last_gift", "gift_count", "total_amount"]].astype(
            float
        )
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * scaled_features.size
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95


def test_level_estimates_beat_mean_baseline_without_leakage(spark, sample_dir):
    estimates_df = skill_level_estimates(spark, sample_dir)
    holdout_pdf = estimates_df.dropna().toPandas()
    assert np.sqrt(
        ((holdout_pdf.estimate - holdout_pdf.known_level) ** 2).mean()
    ) <= 0.8 * holdout_pdf.known_level.std(ddof=0)

    levels_df = source_scan(spark, sample_dir, "skill_proficiency")
    mask_exprs = (
        f"if((length(skill) + {len(name)}) % 10 = 0, 4, {name}) AS {name}"
        for name in levels_df.columns[1:]
    )
    assert_rows_equal(
        estimate_levels(levels_df.selectExpr("skill", *mask_exprs)).drop("known_level"),
        estimates_df.drop("known_level"),
    )


def test_station_forecast_beats_station_mean_baseline(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        readings_pdf = connection.sql(load_sql("station_readings")).df()
    holdout_pdf = station_availability_forecast(spark, sample_dir).toPandas()
    means = (
        readings_pdf[readings_pdf.last_reported < holdout_pdf.last_reported.min()]
        .groupby("station_id")
        .bikes.mean()
    )
    baseline_mae = (
        (holdout_pdf.station_id.map(means) - holdout_pdf.actual_bikes).abs().mean()
    )
    assert (
        holdout_pdf.predicted_bikes - holdout_pdf.actual_bikes
    ).abs().mean() <= 0.6 * baseline_mae


def test_station_forecast_falls_back_to_mean_for_unseen_hour(spark, warehouse):
    hour, day = 3600, 86400
    rows = [
        ("s", hour, 2),
        ("s", 12 * hour, 8),
        ("s", day + hour, 99),
        ("s", day + 6 * hour, 99),
        ("new", day, 1),
    ]
    readings_df = table(
        spark, "station_id string, last_reported bigint, bikes int", rows
    )
    forecast_df = forecast.fit_and_forecast(warehouse, readings_df, date(1970, 1, 2))
    assert_rows_equal(
        forecast_df, [("s", day + hour, 99, 2.0), ("s", day + 6 * hour, 99, 5.0)]
    )


def test_reach_estimates_are_within_five_percent(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        exact_reach = {
            tuple(group): count
            for *group, count in connection.sql(load_sql("exact_reach")).fetchall()
        }
    for *group, estimate in approx_campaign_reach(spark, sample_dir).collect():
        assert estimate == pytest.approx(exact_reach[tuple(group)], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, sample_dir):
    gifts_df = StagedCrm(spark, sample_dir).opportunities.where("is_won AND amount > 0")
    amounts_by_year = dict(
        gifts_df.groupBy(F.year("close_date")).agg(collect_list("amount")).collect()
    )
    for year, percentile, count, estimate in donors.approx_giving_quantiles(
        spark, sample_dir
    ).collect():
        assert estimate in amounts_by_year[year]
        assert (
            sum(amount < estimate for amount in amounts_by_year[year])
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts_by_year[year])
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_linkage_matches_perturbed_contacts_and_rejects_non_matches(
    spark, warehouse, sample_dir
):
    contacts_df = StagedCrm(spark, sample_dir).contacts.dropna(
        subset=["contact_id", "first_name", "last_name"]
    )
    contacts = (
        contacts_df.where("email LIKE '%\\_%' AND mailing_postal_code IS NOT NULL")
        .orderBy("email")
        .take(1200)
    )
    # Generate prospects by perturbing contacts. The source contact's email is the ground-truth label for evaluation.
    perturbations = [
        lambda first, last, email, zip_code: (f"{last}, {first}", email.upper(), None),
        lambda first, last, email, zip_code: ("NA", email, zip_code),
        lambda first, last, email, zip_code: (f"{first} {last}", None, zip_code),
        lambda first, last, email, zip_code: (
            f"{first[0]}. {last}",
            "unknown@mail.example",
            zip_code,
        ),
        lambda first, last, email, zip_code: (
            f"{first} {last[:2]}{last[3:]}",
            None,
            zip_code.lstrip("0"),
        ),
    ]
    ground_truth = {}
    for i, contact in enumerate(contacts):
        fields = (
            contact.first_name,
            contact.last_name,
            contact.email,
            contact.mailing_postal_code,
        )
        ground_truth[perturbations[i % len(perturbations)](*map(str.strip, fields))] = (
            contact.email.strip().lower()
        )
    for i, (contact_a, contact_b) in enumerate(zip(contacts, reversed(contacts))):
        ground_truth[
            f"{contact_a.first_name} {contact_b.last_name}",
            f"stranger{i}@mail.example",
            None,
        ] = None
    prospects_df = table(
        spark, "full_name string, email string, zip string", ground_truth
    )

    email_by_id = {
        row.contact_id: (row.email or "").strip().lower()
        for row in contacts_df.collect()
    }
    linked_df = linkage.link_prospects(warehouse, prospects_df, contacts_df)
    matched_emails = {
        row[:3]: email_by_id.get(row.contact_id) for row in linked_df.collect()
    }
    assert (
        np.mean(
            [
                matched_emails[prospect] == email
                for prospect, email in ground_truth.items()
                if email
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                matched_emails[prospect] is None
                for prospect, email in ground_truth.items()
                if not email
            ]
        )
        >= 0.99
    )


def test_linkage_matches_noisy_signups_and_rejects_relatives_and_non_matches(
    spark, warehouse, sample_dir
):
    contacts_df = StagedCrm(spark, sample_dir).contacts.dropna(
        subset=["contact_id", "first_name", "last_name"]
    )
    complete_df = (
        contacts_df.where("email LIKE '%\\_%' AND length(first_name) > 3")
        .dropna()
        .orderBy("email")
    )
    contacts = complete_df.select(
        "first_name", "last_name", "email", "mailing_postal_code", "phone"
    ).take(1400)
    # Generate one signup per contact. The last two variants represent a different person and should not match.
    variants = {
        "plain": lambda first, last, email, zip_code, phone: (
            f"{first} {last}",
            email,
            zip_code,
            phone,
        ),
        "two typos": lambda first, last, email, zip_code, phone: (
            f"{first[1::-1]}{first[2:]} {last}x",
            None,
            zip_code,
            None,
        ),
        "reversed": lambda first, last, email, zip_code, phone: (
            f"{last} {first}",
            None,
            zip_code,
            None,
        ),
        "one name": lambda first, last, email, zip_code, phone: (
            first,
            None,
            zip_code,
            None,
        ),
        "moved": lambda first, last, email, zip_code, phone: (
            f"{first} {last}",
            "new@mail.example",
            "99999",
            phone,
        ),
        "relative": lambda first, last, email, zip_code, phone: (
            f"Ottoline {last}",
            email,
            zip_code,
            None,
        ),
        "stranger": lambda first, last, email, zip_code, phone: (
            f"{first} Zwyrk",
            None,
            "99999",
            None,
        ),
    }
    signups = []
    for i, (contact, kind) in enumerate(zip(contacts, itertools.cycle(variants))):
        signups.append((i, kind, *variants[kind](*map(str.strip, contact))))
    prospects_df = table(
        spark,
        "at int, kind string, full_name string, email string, zip string, phone string",
        signups,
    )

    email_by_id = {
        row.contact_id: (row.email or "").strip().lower()
        for row in contacts_df.collect()
    }
    linked_rows = linkage.link_prospects(warehouse, prospects_df, contacts_df).collect()
    for kind in variants:
        rows = [row for row in linked_rows if row.kind == kind]
        match_rate = np.mean(
            [
                email_by_id.get(row.contact_id)
                == contacts[row.at].email.strip().lower()
                for row in rows
            ]
        )
        assert (
            match_rate <= 0.02
            if kind in ("relative", "stranger")
            else match_rate >= 0.9
        ), kind


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_signup_match_returns_one_row_per_distinct_signup(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    signups_df = source_scan(spark, data_dir, "prospect_signups")
    assert_rows_equal(
        signup_contact_match(spark, data_dir).select(signups_df.columns),
        signups_df.distinct(),
    )


@pytest.mark.parametrize("true_id", ["a", "z"])
def test_linkage_matches_typos_in_large_block_regardless_of_id_order(
    spark, warehouse, sample_dir, true_id
):
    # These synthetic contacts share a first name, a postal code, and a last-name prefix and suffix.
    distractors = [
        (f"m{consonant}{vowel}", "Ann", f"Ma{consonant}{vowel}san", "99999")
        for consonant in "bcdfg"
        for vowel in "aeiou"
    ]
    schema = "contact_id string, first_name string, last_name string, mailing_postal_code string"
    block_df = table(
        spark, schema, [*distractors, (true_id, "Ann", "Martinson", "99999")]
    )
    contacts_df = StagedCrm(spark, sample_dir).contacts.unionByName(
        block_df, allowMissingColumns=True
    )
    misspelled = [
        (name, None, "99999")
        for name in ("Ann Martinsan", "Anne Martinson", "A. Matinson")
    ]
    prospects_df = table(
        spark, "full_name string, email string, zip string", misspelled
    )
    known_df = contacts_df.where("email IS NOT NULL").orderBy("email").limit(1000)
    prospects_df = prospects_df.union(
        known_df.selectExpr(
            "first_name || ' ' || last_name", "email", "mailing_postal_code"
        )
    )
    linked_df = linkage.link_prospects(warehouse, prospects_df, contacts_df).where(
        "email IS NULL"
    )
    assert [row.contact_id for row in linked_df.collect()] == [true_id] * 3


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_linkage_preserves_all_prospects(spark, request, as_if_large, tables):
    data_dir = request.getfixturevalue(tables)
    linked_df = learned_person_linkage(spark, data_dir)
    assert_matches_sql(
        linked_df.select(linked_df.columns[:4]), load_sql("file_prospects"), data_dir
    )
    assert linked_df.where(
        "(match_probability >= 0.5) IS DISTINCT FROM (contact_id IS NOT NULL)"
    ).isEmpty()
