"""Unsupervised probabilistic record linkage of prospects to CRM contacts (Fellegi and Sunter, 1969).

Records are compared field by field. Chance agreement rates (u-probabilities) are estimated from random pairs.
Agreement rates for true matches (m-probabilities) are learned by expectation maximization. Members of the same
household are modeled as a separate class (Winkler, 1993), since they would otherwise be linked as one person.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    exp,
    expr,
    get,
    lit,
    log1p,
    struct,
    transform,
)

from almoner.operators.skew import salted_join
from almoner.plans.accounts.inspection import parse_account_files
from almoner.plans.accounts.loading import AccountFiles
from almoner.plans.contacts.candidates import (
    COMPARED_FIELDS,
    AGREEMENT_LEVELS,
    decode_agreement_levels,
    compare_candidates,
    build_contact_profiles,
    agreement_level_index,
    build_prospect_profiles,
)
from almoner.sources.landing import select_fields_by_name
from almoner.sources.scratch import materialize, materialize_result
from almoner.sources.tables import literal_table
from almoner.sources.warehouse import Warehouse

MODEL_TABLE = "models.person_linkage"
SIGNUP_MODEL_TABLE = "models.signup_linkage"
MODEL_SCHEMA = "relation string, field string, agreement string, log_odds double"
PRIOR = "(prior)"

PROSPECT_FIELDS = ("full_name", "email", "zip")

# Initial agreement rates for EM, by relation, field and agreement level. Missing fields contribute no evidence for or
# against a match.
PERSON, HOUSEHOLD = "person", "household"
_MATCH_RATES = {"equal": 0.85, "typo": 0.06, "initial": 0.06, "different": 0.03}
_NON_MATCH_RATES = {"equal": 0.001, "typo": 0.001, "initial": 0.008, "different": 0.99}
_MIXED_RATES = {"equal": 0.3, "typo": 0.001, "initial": 0.001, "different": 0.698}
INITIAL_RATES = {
    PERSON: dict.fromkeys(COMPARED_FIELDS, _MATCH_RATES),
    HOUSEHOLD: {
        "given": _NON_MATCH_RATES,
        "family": _MATCH_RATES,
        "email": _MIXED_RATES,
        "phone": _MIXED_RATES,
        "area": _MATCH_RATES,
    },
}
EM_ITERATIONS = 50
MIN_LINK_PROBABILITY = 0.5

PatternCounts = Mapping[tuple[str | None, ...], float]
Rates = Mapping[str, Mapping[str, float]]
Weights = dict[tuple[str, str | None], float]


def file_prospects(files: AccountFiles) -> DataFrame:
    """Return each distinct (name, email, postal code) in well-formed account files, with its ``record_count``."""
    records = select_fields_by_name(parse_account_files(files), PROSPECT_FIELDS)
    return records.groupBy(*PROSPECT_FIELDS).agg(F.count("*").alias("record_count"))


def link_prospects(
    warehouse: Warehouse,
    prospects: DataFrame,
    contacts: DataFrame,
    model_table: str = MODEL_TABLE,
) -> DataFrame:
    """Fit and save the model, then link each distinct prospect to its most likely contact.

    ``match_probability`` is the best candidate's probability, or 0 if there is none. If it is at least 0.5,
    ``contact_id`` identifies that candidate and ``alike_contacts`` counts the contacts that match in the same way.
    """
    contact_profiles = materialize(build_contact_profiles(contacts))
    prospect_profiles = materialize(build_prospect_profiles(prospects))
    contact_count = contact_profiles.count()

    def select_best_candidates() -> DataFrame:
        comparisons = compare_candidates(
            prospect_profiles, contact_profiles, contact_count
        )
        model = warehouse.replace(model_table, fit_linkage(comparisons, contact_count))
        sort_keys = transform(
            "candidates", lambda candidate: _candidate_sort_key(model, candidate)
        )
        return comparisons.select(
            "prospect", array_min(sort_keys).alias("best")
        ).select("prospect", "best.*")

    best_matches = materialize_result(warehouse.spark, select_best_candidates)
    best_matches = salted_join(
        best_matches,
        contact_profiles.select("person", "contact_id"),
        ["person"],
        "left",
    )
    best_matches = prospect_profiles.select("prospect", "record").join(
        best_matches, "prospect"
    )
    is_linked = f"match_probability >= {MIN_LINK_PROBABILITY}"
    return best_matches.withColumn(
        "match_probability", expr("coalesce(1 / (1 + exp(against)), 0)")
    ).selectExpr(
        "record.*",
        f"if({is_linked}, contact_id, NULL) AS contact_id",
        "match_probability",
        f"if({is_linked}, alike, 0) AS alike_contacts",
    )


def fit_linkage(comparisons: DataFrame, contact_count: int) -> DataFrame:
    """Fit each relation's prior log odds relative to unrelated pairs, and its weight per field and agreement level.

    Spark aggregates the pairs into counts per agreement pattern, of which there are at most 675.
    """
    pairs = comparisons.selectExpr(
        "posexplode(concat(array(by_chance), candidates.agreement)) AS (place, agreement)"
    )
    counts = pairs.groupBy(col("place") == 0, "agreement").count().collect()
    chance_counts, candidate_counts = {}, {}
    for by_chance, agreement, count in sorted(
        counts, key=lambda row: str(decode_agreement_levels(row.agreement))
    ):
        (chance_counts if by_chance else candidate_counts)[
            decode_agreement_levels(agreement)
        ] = count
    total_pairs = max(sum(chance_counts.values()) * contact_count, 1)
    chance_rates = _agreement_rates(
        chance_counts, dict.fromkeys(COMPARED_FIELDS, dict.fromkeys(_MATCH_RATES, 0.5))
    )

    def estimate_weights(
        relation: str, expected_counts: PatternCounts, prior: float
    ) -> Weights:
        rates = _agreement_rates(expected_counts, INITIAL_RATES[relation])
        if relation == HOUSEHOLD:
            # A different given name defines this relation. Hold its rates fixed, or it would absorb misspelled matches.
            rates |= {
                ("given", level): rate for level, rate in _NON_MATCH_RATES.items()
            }
        return {
            term: math.log(rate / chance_rates[term]) for term, rate in rates.items()
        } | {(PRIOR, None): prior}

    model = {
        relation: estimate_weights(relation, {}, math.log(0.5 / max(contact_count, 1)))
        for relation in INITIAL_RATES
    }
    for _ in range(EM_ITERATIONS):
        posteriors = {
            pattern: _posteriors(model, pattern) for pattern in candidate_counts
        }
        for relation in model:
            expected_counts = {
                pattern: count * posteriors[pattern][relation]
                for pattern, count in candidate_counts.items()
            }
            model[relation] = estimate_weights(
                relation,
                expected_counts,
                math.log((sum(expected_counts.values()) + 0.5) / total_pairs),
            )

    rows = (
        {"relation": relation, "field": field, "agreement": level, "log_odds": weight}
        for relation, weights in model.items()
        for (field, level), weight in weights.items()
    )
    return literal_table(pairs.sparkSession, rows, MODEL_SCHEMA)


def _posteriors(
    model: Mapping[str, Weights], pattern: tuple[str | None, ...]
) -> dict[str, float]:
    terms = [(PRIOR, None), *zip(COMPARED_FIELDS, pattern)]
    odds = {
        relation: math.exp(sum(weights.get(term, 0) for term in terms))
        for relation, weights in model.items()
    }
    return {
        relation: value / (1 + sum(odds.values())) for relation, value in odds.items()
    }


def _agreement_rates(pattern_counts: PatternCounts, smoothing: Rates) -> Weights:
    """Return the smoothed rate of each agreement level per field, excluding pairs where the field is missing."""
    rates = {}
    for i, field in enumerate(COMPARED_FIELDS):
        counts = {
            level: pseudocount
            + sum(
                count
                for pattern, count in pattern_counts.items()
                if pattern[i] == level
            )
            for level, pseudocount in smoothing[field].items()
        }
        rates.update(
            {
                (field, level): count / sum(counts.values())
                for level, count in counts.items()
            }
        )
    return rates


def _candidate_sort_key(model: DataFrame, candidate: Column) -> Column:
    """Build a key that sorts the most likely candidate first, breaking ties by lowest ``alike``, then ``contact_id``."""
    person_log_odds, household_log_odds = (
        _log_odds(model, relation, candidate["agreement"])
        for relation in (PERSON, HOUSEHOLD)
    )
    non_match_log_odds = log1p(exp(household_log_odds)) - person_log_odds
    return struct(
        non_match_log_odds.alias("against"),
        candidate["alike"].alias("alike"),
        candidate["person"].alias("person"),
    )


def _log_odds(model: DataFrame, relation: str, agreement: Column) -> Column:
    rows = model.filter(col("relation") == relation).collect()
    weights = {(field, level): weight for _, field, level, weight in rows}
    terms = (
        get(
            lit([weights.get((field, level), 0.0) for level in AGREEMENT_LEVELS]),
            agreement_level_index(agreement, field),
        )
        for field in COMPARED_FIELDS
    )
    return sum(terms) + weights[PRIOR, None]
