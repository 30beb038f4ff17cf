"""Minimum-cost repair of conversation structure, with an audit trail of the edits.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. ``turn_taking`` defines the
valid role sequences and the edit costs. A typical conversation is shuffled once and repaired as a whole. One with
too many turns for a single task is split into parts, which gives the same result:

1. Compute each part's minimum-cost edits for every pair of source and target states.
2. Run a second search, with one step per part, to choose each part's source and target state.
3. Apply each part's edits for the chosen states.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.conversations import turn_taking
from almoner.llm.conversations.audit_paths import Transition, find_min_cost_paths
from almoner.llm.conversations.turn_taking import (
    DELETE,
    END,
    FAULTS,
    LEGAL_NEIGHBOURS,
    START,
    TRANSITIONS,
)
from almoner.llm.tasks import map_batches
from almoner.operators.ranking import with_global_row_number
from almoner.operators.skew import salted_join, sample_hot_keys
from almoner.sources.scratch import materialize

# Maximum number of turns of one conversation that a task holds in memory at a time.
MAX_TURNS_PER_PART = 2000

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SUMMARY_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), "audit string"]
)
_EDITS_SCHEMA = "array<struct<turn: bigint, edit: string, fault: string, role: string, text: string>>"
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, edits: string>>"
)
_ROUTE_SCHEMA = (
    "struct<source: int, target: int, role_before: string, turn_before: bigint>"
)
_UNSPLIT_ROUTE = {
    "source": START,
    "target": END,
    "role_before": None,
    "turn_before": None,
}

# The join key is a struct to make it null-safe: Spark matches structs with null fields, but not null keys.
_CONVERSATION_KEY = "conversation"
_PART_KEYS = [_CONVERSATION_KEY, "part"]
_TURN_ORDER = ["turn", "role", "text"]

Rows = Iterator[dict]


def repair_conversations(
    turns: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Return one row of repairs per conversation (``is_whole``), or per ``part`` if it exceeds ``part_turns`` turns.

    ``audit`` lists the one-letter codes of the minimum-cost edits in order, with ties broken lexicographically.
    ``edits`` has the details: each turn with its fault and resulting role, and each inserted turn with empty text.
    ``COUNT_COLUMNS`` hold the counts of skipped turn numbers, turns with each fault and invalid adjacent role pairs,
    plus the cost. To combine a conversation's parts, sum the counts and concatenate audits and edits in part order.

    Turns are sorted by ``turn``, nulls first, then by role and text. A null role or text is treated as one space, and
    rows with a null ``conv_id`` form one conversation. A repeated row is a duplicate turn. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    keyed_turns = turns.select(
        struct("conv_id").alias(_CONVERSATION_KEY),
        col("turn").cast("bigint"),
        *(
            make_valid_utf8(coalesce(name, lit(" "))).alias(name)
            for name in ("role", "text")
        ),
    )
    oversized_keys = materialize(
        keyed_turns.groupBy(_CONVERSATION_KEY)
        .count()
        .where(col("count") > part_turns)
        .drop("count")
    )
    if oversized_keys.isEmpty():
        return _repair_parts(keyed_turns.withColumn("part", expr("0L")), is_whole=True)
    hot_keys = sample_hot_keys(keyed_turns, [_CONVERSATION_KEY])
    regular_df, oversized_df = (
        salted_join(keyed_turns, oversized_keys, [_CONVERSATION_KEY], how, hot_keys)
        for how in ("anti", "semi")
    )
    unsplit_repairs = _repair_parts(
        regular_df.withColumn("part", expr("0L")), is_whole=True
    )
    return unsplit_repairs.union(
        _repair_parts(
            _with_routes(_split_into_parts(oversized_df, part_turns)), is_whole=False
        )
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the turns kept or inserted by ``repair_conversations``. Sort by ``part`` and ``step`` for turn order."""
    edits = repairs.select(
        "conv_id", "part", posexplode("edits").alias("step", "edited")
    )
    return edits.select("conv_id", "part", "step", "edited.*").where(
        col("edit") != DELETE
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` of its ``role:text`` lines.

    Partial digests cannot be merged, so the parts of a split conversation are streamed through one task in order.
    """
    retained_turns = F.filter("edits", lambda turn: turn.edit != DELETE)
    lines = transform(retained_turns, lambda turn: concat_ws(":", turn.role, turn.text))
    parts = repairs.select(
        "conv_id",
        "part",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("lines"),
    )
    unsplit_summaries = parts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = f"{_SUMMARY_SCHEMA}, repaired_sha256 string"
    return unsplit_summaries.union(
        _map_groups(
            parts.where("NOT is_whole"),
            ["conv_id"],
            ["part"],
            _merge_part_summaries,
            schema,
        )
    )


def _repair_parts(turns: DataFrame, is_whole: bool) -> DataFrame:
    parts = _map_groups(
        turns,
        _PART_KEYS,
        _TURN_ORDER,
        _repair_part,
        f"{_SUMMARY_SCHEMA}, edits {_EDITS_SCHEMA}",
    )
    return parts.select(
        f"{_CONVERSATION_KEY}.*",
        "part",
        lit(is_whole).alias("is_whole"),
        *COUNT_COLUMNS,
        "audit",
        "edits",
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` and flag duplicates, within or across parts, with ``is_repeat``."""
    content_hash = sha2(concat(sha2("role", 256), "text"), 256)
    # A materialized unique id acts as a tiebreaker, so a range boundary can fall between identical rows.
    materialized = materialize(
        turns.withColumn("serial", monotonically_increasing_id())
    )
    numbered = with_global_row_number(
        materialized, "number", _CONVERSATION_KEY, *_TURN_ORDER, "serial"
    ).withColumn("speech", content_hash)
    first_occurrences = numbered.groupBy(_CONVERSATION_KEY, "speech").agg(
        F.min("number").alias("first")
    )
    return salted_join(
        numbered, first_occurrences, [_CONVERSATION_KEY, "speech"]
    ).selectExpr(
        *turns.columns,
        f"number DIV {part_turns} AS part",
        "number > first AS is_repeat",
    )


def _with_routes(turns: DataFrame) -> DataFrame:
    """Add the ``route`` of each turn's part: its source and target states, and the preceding role and turn."""
    turns = materialize(turns)
    schema = f"moves {_TRANSITIONS_SCHEMA}, last_role string, last_turn bigint"
    part_transitions = _map_groups(
        turns, _PART_KEYS, _TURN_ORDER, _compute_part_transitions, schema
    )
    routes = _map_groups(
        part_transitions,
        [_CONVERSATION_KEY],
        ["part"],
        _choose_routes,
        f"part bigint, route {_ROUTE_SCHEMA}",
    )
    return turns.join(routes, _PART_KEYS)


def _repair_part(group: Rows) -> Rows:
    """Repair the turns of one part and yield its edits and summary."""
    rows = list(group)
    route = rows[0].get("route", _UNSPLIT_ROUTE)
    faults = _detect_faults(rows)
    roles = [row["role"] for row in rows]
    kinds = tuple(map(turn_taking.turn_kind, roles, faults))
    transition = turn_taking.cheapest_moves(
        kinds, route["source"], route["target"] == END
    )[route["target"]]

    edits = []
    for index, edit, role in turn_taking.iter_edited_roles(roles, transition):
        turn, fault, text = (
            (None, None, "")
            if index is None
            else (rows[index]["turn"], faults[index], rows[index]["text"])
        )
        edits.append(
            {"turn": turn, "edit": edit, "fault": fault, "role": role, "text": text}
        )
    turn_numbers = {route["turn_before"], *(row["turn"] for row in rows)} - {None}
    initials = [role[:1] for role in (route["role_before"], *roles) if role is not None]
    yield {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(
            first + second not in LEGAL_NEIGHBOURS
            for first, second in pairwise(initials)
        ),
        "cost": transition.cost,
        "audit": transition.edits,
        "edits": edits,
    }


def _detect_faults(rows: list[dict]) -> list[str | None]:
    seen, faults = set(), []
    for row in rows:
        dedup_key = row["role"], row["text"]
        faults.append(
            turn_taking.detect_fault(
                row["text"], dedup_key in seen or row.get("is_repeat", False)
            )
        )
        seen.add(dedup_key)
    return faults


def _compute_part_transitions(group: Rows) -> Rows:
    """Compute a part's minimum-cost transitions, encoding each audit as one character that preserves sort order."""
    rows = list(group)
    kinds = tuple(
        map(turn_taking.turn_kind, (row["role"] for row in rows), _detect_faults(rows))
    )
    transitions = [
        transition
        for source in TRANSITIONS
        for is_last in (False, True)
        for transition in turn_taking.cheapest_moves(kinds, source, is_last).values()
    ]
    ranked = enumerate(
        sorted(transitions, key=lambda transition: transition.edits), ord("A")
    )
    encoded = [
        transition._replace(edits=chr(code_point))._asdict()
        for code_point, transition in ranked
    ]
    yield {
        "moves": encoded,
        "last_role": rows[-1]["role"][:1],
        "last_turn": rows[-1]["turn"],
    }


def _choose_routes(group: Rows) -> Rows:
    """Select one transition per part to minimize the conversation's total cost."""
    parts = list(group)
    steps = [
        {
            transition["edits"]: Transition(**transition)
            for transition in part.pop("moves")
        }
        for part in parts
    ]
    codes = str(
        find_min_cost_paths((transitions.values() for transitions in steps), START)[
            END
        ].audit
    )
    previous = {"role_before": None, "turn_before": None}
    for part, transitions, code in zip(parts, steps, codes):
        transition = transitions[code]
        yield {
            "part": part["part"],
            "route": {
                "source": transition.source,
                "target": transition.target,
                **previous,
            },
        }
        previous = {"role_before": part["last_role"], "turn_before": part["last_turn"]}


def _merge_part_summaries(parts: Rows) -> Rows:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        counts.update({name: part[name] for name in COUNT_COLUMNS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update((separator + part["lines"]).encode())
            separator = "\n"
    yield {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _map_groups(
    df: DataFrame,
    key_columns: list[str],
    sort_columns: list[str],
    func: Callable[[Rows], Rows],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``. Its output must match ``schema``; key columns are prepended.

    ``applyInArrow`` would load a whole group into memory and incur a round trip for each of many small groups.
    """
    result_type = StructType(
        [*df.select(*key_columns).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_index = 0

        def iter_rows() -> Rows:
            nonlocal batch_index
            for batch_index, batch in enumerate(batches):
                yield from batch.to_pylist()

        results, last_flush_index = [], 0
        for key_values, group in groupby(
            iter_rows(), lambda row: [row[name] for name in key_columns]
        ):
            results += (
                dict(zip(key_columns, key_values), **result) for result in func(group)
            )
            if batch_index > last_flush_index:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, last_flush_index = [], batch_index
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_batches(
        df.repartition(*key_columns).sortWithinPartitions(*key_columns, *sort_columns),
        process_partition,
        result_type.toDDL(),
    )
