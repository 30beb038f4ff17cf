"""Test conversation repair against a brute-force search. All turns are synthetic, most deliberately malformed."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from almoner.llm.conversations import audit_paths, turn_taking
from almoner.llm.conversations.audit_paths import Audit
from almoner.llm.conversations.repair import (
    repair_conversations,
    summarize_repairs,
    get_repaired_turns,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\xa0",
    "Yes.",
    "Yes. ",
    "No!\n",
    "Why?",
    "and then",
    "日本語。",
    "...",
]


def make_turns_df(spark, rows, id_type="bigint"):
    schema = f"conv_id {id_type}, turn int, role string, text string"
    return spark.createDataFrame(rows, schema).coalesce(3).checkpoint()


def random_turns(rng, conv_id, count):
    for i in range(count):
        turn = rng.choice([i, i, i, i + 3, None])
        yield conv_id, turn, rng.choice(ROLES), rng.choice(
            [*TEXTS, *[f"Line {i}."] * 20]
        )


@pytest.mark.parametrize(
    "modulus", [audit_paths.HASH_MODULUS, 5, 1], ids=["sound", "weak", "constant"]
)
def test_audits_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_paths, "HASH_MODULUS", modulus)
    rng, audits = Random(1), {Audit(): ""}
    for _ in range(150):
        (prefix, text), edits = rng.choice([*audits.items()][-12:]), "".join(
            rng.choices("DK", k=2)
        )
        audits[prefix.extended(edits)] = text + edits
    assert all(str(audit) == text for audit, text in audits.items())
    assert all(
        (left < right) == (audits[left] < audits[right])
        for left, right in product(audits, repeat=2)
    )


def test_min_cost_repair_matches_brute_force_for_all_short_conversations():
    turn_templates = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""])
    )
    for rows in (
        rows for size in range(5) for rows in product(turn_templates, repeat=size)
    ):
        rows = [(i, role, text.format(i)) for i, (role, text) in enumerate(rows)]
        kinds = tuple(
            turn_taking.turn_kind(role, turn_taking.detect_fault(text, False))
            for _, role, text in rows
        )
        move = turn_taking.cheapest_moves(kinds, turn_taking.START, True)[
            turn_taking.END
        ]
        assert (move.cost, move.edits) == brute_force.repair_conversation(rows)[5:7]


def test_repairs_example_conversation_with_one_shuffle(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi!"),
        (3, "user", "Well"),
        (3, "user", "Well"),
    ]
    rows += [(4, "user", "Sure."), (5, "user", " ")]
    repairs_df = repair_conversations(
        make_turns_df(spark, [("chat", *row) for row in rows], "string")
    )
    assert summarize_repairs(repairs_df).first()[:-1] == (
        "chat",
        1,
        1,
        1,
        1,
        4,
        11,
        "KIKKDRD",
    )
    assert get_repaired_turns(repairs_df).orderBy("step").select(
        "turn", "role", "text"
    ).collect() == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hi!"),
        (3, "user", "Well"),
        (4, "assistant", "Sure."),
    ]
    assert get_physical_plan(summarize_repairs(repairs_df)).count("Exchange") == 1


@pytest.mark.parametrize("part_turns", [2000, 7, 1])
def test_edge_case_repairs_match_brute_force_for_any_part_size(
    spark, as_if_large, part_turns
):
    rng = Random(2)
    rows = [
        row
        for conv_id in [None, *range(80)]
        for row in random_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [
        *random_turns(rng, 100, 250),
        *[(101, 1, "user", "Again.")] * 40,
        *[(102, None, None, None)] * 9,
    ]
    rows += [
        (103, 0, "user", "A very long turn. " * 200_000),
        *random_turns(rng, None, 12),
    ]
    df = with_clashing_columns(make_turns_df(spark, rows)).withColumns(
        {"part": lit("x"), "route": create_map()}
    )
    assert_rows_equal(
        summarize_repairs(repair_conversations(df, part_turns)),
        brute_force.conversation_summaries(rows),
    )


def test_repairs_large_conversation_in_bounded_parts(spark):
    role_expr = "IF(xxhash64(id % 15000) % 3 = 0, 'user', 'assistant') AS role"
    df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "concat(id % 15000, '.') AS text"
    )
    repairs_df = repair_conversations(df, part_turns=500).checkpoint()
    part_sizes = repairs_df.select(
        F.size(F.filter("edits", lambda turn: turn.edit != "I"))
    ).collect()
    assert max(part_sizes)[0] == 500 and len(part_sizes) >= 40
    roles = (
        get_repaired_turns(repairs_df).orderBy("part", "step").select("role").collect()
    )
    assert re.fullmatch("(ua)+", "".join(row.role[0] for row in roles))
    assert summarize_repairs(repairs_df).first().duplicate == 5000


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(make_turns_df(spark, []))
    assert (
        summarize_repairs(repairs_df).isEmpty()
        and get_repaired_turns(repairs_df).isEmpty()
    )
