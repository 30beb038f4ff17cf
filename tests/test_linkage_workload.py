"""Record linkage keeps shuffle volume per record low. All personal data is synthetic."""

import random
import string

import pytest

from almoner.plans.contacts import candidates, linkage
from almoner.sources.scratch import materialize
from tests.datasets import table
from tests.workload import measured

CONTACT_SCHEMA = "contact_id string, first_name string, last_name string, email string, mailing_postal_code string, phone string"


def make_synthetic_contacts(count):
    rng = random.Random(0)
    names = [
        ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2)]
        for _ in range(count)
    ]
    return [
        (f"c{i}", *name, f"p{i}@mail.example", f"{10_000 + i}", f"555{i:04}")
        for i, name in enumerate(names)
    ]


def test_form_payload_columns_are_not_replicated_per_blocking_key(spark, warehouse):
    people = make_synthetic_contacts(200)
    rng = random.Random(1)
    note_bytes = 20_000
    rows = [
        (f"{first} {last}", *rest, rng.randbytes(note_bytes // 2).hex())
        for _, first, last, *rest in people
    ]
    forms = table(
        spark,
        "full_name string, email string, zip string, phone string, note string",
        rows,
    )
    with measured(spark) as workload:
        linked = linkage.link_prospects(
            warehouse, forms, table(spark, CONTACT_SCHEMA, people)
        ).collect()
    assert {(row.contact_id, row.note) for row in linked} == {
        (p[0], row[-1]) for p, row in zip(people, rows)
    }
    assert 0 < workload.shuffled_bytes < 3 * note_bytes * len(rows)


def test_prospect_with_unique_email_looks_up_few_blocking_keys(spark, warehouse):
    people = make_synthetic_contacts(500)
    rows = [
        (f"{last}, {first}", email, postal_code, 1)
        for _, first, last, email, postal_code, _ in people
    ]
    prospects = table(
        spark, "full_name string, email string, zip string, record_count bigint", rows
    )
    contacts = table(spark, CONTACT_SCHEMA, people)
    lookup_counts = []
    original_materialize = candidates.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        if {"reading", "block"} <= set(materialized.columns):
            lookup_counts.append(materialized.count())
        return materialized

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(candidates, "materialize", materialize_spy)
        linked = linkage.link_prospects(warehouse, prospects, contacts).collect()
    assert {(row.contact_id, row.email, row.alike_contacts) for row in linked} == {
        (p[0], p[3], 1) for p in people
    }
    # Three blocking keys per prospect: email, name, and name with postal code.
    assert 3 * len(rows) <= sum(lookup_counts) < 4 * len(rows)


def test_variants_of_common_name_are_not_shuffled_per_prospect(
    spark, warehouse, as_if_large
):
    letters = string.ascii_lowercase[:20]
    people = make_synthetic_contacts(800)
    name_variants = [(f"Mari{a}", f"Hans{b}n") for a in letters for b in letters]
    similar_name_contacts = [
        (p[0], *name, *p[3:]) for p, name in zip(people[400:], name_variants)
    ]
    same_name_contacts = [(p[0], "Maria", "Hansen", *p[3:]) for p in people[:400]]
    rows = [
        ("Maria Hansen", email, postal_code)
        for *_, email, postal_code, _ in same_name_contacts
    ]
    prospects = table(spark, "full_name string, email string, zip string", rows)
    contacts = table(spark, CONTACT_SCHEMA, same_name_contacts + similar_name_contacts)
    with measured(spark) as workload:
        linked = linkage.link_prospects(warehouse, prospects, contacts).collect()
    assert {(row.contact_id, row.email) for row in linked} == {
        (p[0], p[3]) for p in same_name_contacts
    }
    assert (
        0
        < workload.shuffled_rows
        < len(same_name_contacts) * len(similar_name_contacts) / 2
    )


def test_candidates_are_deduplicated_across_blocking_keys(spark):
    people = [
        ("neighbour", "Anna", "Anne", None, "11111", None),
        ("elsewhere", "Anna", "Anne", "other@mail.example", "22222", "5550001"),
        ("initial", "A.", "Anne", None, None, None),
        ("reversed", "Annex", "Anna", None, "22222", None),
        ("renamed", "Anna", "Berg", "anna@mail.example", None, None),
        ("stranger", "Carl", "Berg", None, "11111", None),
    ]
    prospect = table(
        spark,
        "full_name string, email string, zip string",
        [("Anna Anne", "anna@mail.example", "11111")],
    )
    contacts = materialize(
        candidates.build_contact_profiles(table(spark, CONTACT_SCHEMA, people))
    )
    prospect_profiles = materialize(candidates.build_prospect_profiles(prospect))
    comparisons = candidates.compare_candidates(
        prospect_profiles, contacts, len(people)
    )
    ids = dict(contacts.select("person", "contact_id").collect())
    matches = comparisons.first().candidates
    assert sorted(
        (ids[match.person], *candidates.decode_agreement_levels(match.agreement))
        for match in matches
    ) == [
        ("elsewhere", "equal", "equal", "different", None, "different"),
        ("initial", "initial", "equal", None, None, None),
        ("neighbour", "equal", "equal", None, None, "equal"),
        ("renamed", "equal", "different", "equal", None, None),
        ("reversed", "typo", "equal", None, None, "different"),
    ]
