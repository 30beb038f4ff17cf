"""Distributed training of the conditional random field (CRF) on labelled text."""

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from almoner.llm.arrays import lengths_to_offsets, batch_slices
from almoner.llm.pii.crf import SemiMarkovCrf
from almoner.llm.pii.examples import ENTITY_TEMPLATES, generate_synthetic_examples
from almoner.llm.pii.segments import MAX_ENTITY_TOKENS, Lattice
from almoner.llm.tasks import prepare_workers, whole_text

EXAMPLES_PER_TASK = 1500
DEFAULT_EXAMPLES = 9000

EPOCHS = 2
BATCH_EXAMPLES = 16
BATCH_CHARACTERS = 1 << 13
LEARNING_RATE = 0.4

PARAMETER_BLOCKS = 128


def fit_default_model(spark: SparkSession) -> SemiMarkovCrf:
    """Fit a model on data from ``generate_synthetic_examples``. Training is deterministic and takes a few seconds."""
    return fit_model(
        generate_synthetic_examples(spark, DEFAULT_EXAMPLES), tuple(ENTITY_TEMPLATES)
    )


def fit_model(examples_df: DataFrame, kinds: tuple[str, ...]) -> SemiMarkovCrf:
    """Fit a model on all rows of ``examples_df``, each with a ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    Each task maximises the likelihood of about ``EXAMPLES_PER_TASK`` examples with AdaGrad, and the parameters are then
    averaged across tasks. Examples are deduplicated, and a null text or span list is treated as empty. A span is
    ignored if its kind is not in ``kinds``, it overlaps an earlier span, or it is not 1 to 16 whole tokens.
    """
    prepare_workers(examples_df.sparkSession)
    examples_df = examples_df.select(whole_text().alias("text"), "spans")
    n_tasks = max(1, round(examples_df.count() / EXAMPLES_PER_TASK))
    partitioned_df = (
        examples_df.distinct()
        .withColumn("task", pmod(F.hash("text"), lit(n_tasks)))
        .repartitionById(n_tasks, "task")
    )

    def fit_partition(table: pa.Table) -> pa.Table:
        return _fit_task_parameters(table, kinds)

    blocks_df = partitioned_df.groupBy("task").applyInArrow(
        fit_partition, "block int, task int, values array<float>"
    )
    mean_blocks = (
        blocks_df.groupBy("block")
        .applyInArrow(_average_block, "block int, values array<float>")
        .toArrow()
    )

    model = SemiMarkovCrf.untrained(kinds)
    if len(mean_blocks):
        parameters = (
            mean_blocks.sort_by("block")["values"].combine_chunks().flatten().to_numpy()
        )
        model.weights.flat, model.transitions.flat = np.split(
            parameters, [model.weights.size]
        )
    return model


def _fit_task_parameters(table: pa.Table, kinds: tuple[str, ...]) -> pa.Table:
    """Train on one task's examples and return the weights followed by the transitions, split into numbered blocks."""
    examples = sorted(table.to_pylist(), key=repr)
    rng = Random(0)
    model = SemiMarkovCrf.untrained(kinds)
    accumulators = SemiMarkovCrf.untrained(kinds)
    for _ in range(EPOCHS):
        rng.shuffle(examples)
        for batch in _iter_minibatches(examples):
            lattice, entities = _build_labelled_lattice(batch, kinds)
            if lattice.position.any():
                rows, weight_gradient, transition_gradient = model.gradient(
                    lattice, entities
                )
                _adagrad_step(
                    model.weights, accumulators.weights, rows, weight_gradient
                )
                _adagrad_step(
                    model.transitions,
                    accumulators.transitions,
                    slice(None),
                    transition_gradient,
                )
    blocks = np.array_split(
        np.append(model.weights, model.transitions).astype(np.float32), PARAMETER_BLOCKS
    )
    task_ids = pa.repeat(table["task"][0], len(blocks))
    return pa.table(
        {
            "block": np.arange(len(blocks), dtype=np.int32),
            "task": task_ids,
            "values": blocks,
        }
    )


def _iter_minibatches(examples: list[dict]) -> Iterator[list[dict]]:
    """Yield batches of whole examples in order. Batches are padded to their longest text, so long texts get smaller ones."""
    for start in range(0, len(examples), BATCH_EXAMPLES):
        batch = examples[start : start + BATCH_EXAMPLES]
        for rows in batch_slices(
            lengths_to_offsets([len(example["text"]) for example in batch]),
            BATCH_CHARACTERS,
        ):
            yield batch[rows]


def _average_block(table: pa.Table) -> pa.Table:
    """Average one parameter block across tasks, sorting by task so that floating-point rounding is deterministic."""
    values = np.stack(table.sort_by("task")["values"].to_numpy())
    return pa.table({"block": table["block"][:1], "values": [values.mean(axis=0)]})


def _adagrad_step(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    accumulator[rows] += gradient**2
    parameters[rows] += LEARNING_RATE * gradient / np.sqrt(accumulator[rows] + 0.1)


def _build_labelled_lattice(
    examples: list[dict], kinds: tuple[str, ...]
) -> tuple[Lattice, list[tuple[int, int, int]]]:
    """Return the lattice for ``examples`` and a ``(first token, last token, label)`` tuple for each entity."""
    lattice = Lattice(
        (example["text"], 0, len(example["text"])) for example in examples
    )
    token_indices = np.flatnonzero(lattice.position)
    example_indices = lattice.stretch[token_indices].tolist()
    token_by_start = dict(
        zip(
            zip(example_indices, lattice.starts[token_indices].tolist()),
            token_indices.tolist(),
        )
    )
    token_by_end = dict(
        zip(
            zip(example_indices, lattice.ends[token_indices].tolist()),
            token_indices.tolist(),
        )
    )
    aligned_spans = sorted(
        (
            token_by_start[row, span["start"]],
            token_by_end[row, span["end"]],
            kinds.index(span["kind"]) + 1,
        )
        for row, example in enumerate(examples)
        for span in filter(None, example["spans"] or ())
        if span["kind"] in kinds
        and (row, span["start"]) in token_by_start
        and (row, span["end"]) in token_by_end
    )
    entities = []
    for first, last, label in aligned_spans:
        is_valid_segment = (
            0 <= last - first < min(MAX_ENTITY_TOKENS, lattice.position[last])
        )
        if is_valid_segment and (not entities or first > entities[-1][1]):
            entities.append((first, last, label))
    return lattice, entities
