"""Concatenate consecutive lines of large CSV files into runs within the reading task, avoiding a shuffle."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.functions.csv_text import closes_quote, closes_quote_properly, opens_quote

# A block's initial quote state is unknown when it is read, so run metadata is computed for both possible states.
QUOTE_STATES = ("if_closed", "if_open")

_QUOTE_STATE_TYPE = (
    "struct<piece bigint, is_whole boolean, before bigint, count bigint>"
)
_RUN_SCHEMA = f"""path string, size bigint, modified bigint, split bigint, block bigint,
    opens boolean, closes boolean, closes_properly boolean,
    line bigint, text binary, bytes int, if_closed {_QUOTE_STATE_TYPE}, if_open {_QUOTE_STATE_TYPE}"""


def split_line_runs(
    lines_df: DataFrame, max_block_lines: int, run_bytes: int
) -> DataFrame:
    """Split ``read_file_lines`` output into blocks, then into runs at the first possible record start per ``run_bytes``.

    Blocks (``block``), runs (``line``) and chunks (``piece``) are identified by the unique ID of their first line.
    ``opens`` and ``closes`` give a block's effect on the quote state, as they do for a line. ``closes_properly`` comes
    from the block's first line that closes a quote, if any.

    For each of the ``QUOTE_STATES``, ``piece`` is the run's chunk (null if it started in an earlier block) and
    ``is_whole`` is true if the run is the entire chunk. ``count`` is the number of records starting in the run, and
    ``before`` is the number starting in the block's earlier runs.
    """
    schema = StructType.fromDDL(_RUN_SCHEMA)
    use_large_types = (
        lines_df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    # These functions are nested so they are pickled by value and executors do not need this package installed.
    def to_numpy(column):
        return column.to_numpy(zero_copy_only=False)

    def compute_quote_states(opens, closes):
        """For each initial state, return whether a quote is open before each line and after the last."""
        toggle_counts = np.cumsum(opens & closes)
        last_set_index = np.maximum.accumulate(
            np.where(opens != closes, np.arange(len(opens)), -1)
        )
        base_state = opens[last_set_index] - toggle_counts[last_set_index]
        return [
            np.r_[
                initial,
                np.where(last_set_index < 0, initial, base_state) + toggle_counts,
            ]
            % 2
            == 1
            for initial in (0, 1)
        ]

    def split_block(block):
        opens, closes, is_non_empty = (
            to_numpy(block[name]) for name in ("opens", "closes", "is_filled")
        )
        states = compute_quote_states(opens, closes)
        offsets = np.r_[0, np.cumsum(to_numpy(pc.binary_length(block["text"])))]
        record_starts = (np.flatnonzero(~is_open[:-1]) for is_open in states)
        run_starts = (
            indices[np.unique(offsets[indices] // run_bytes, return_index=True)[1]]
            for indices in record_starts
        )
        run_boundaries = np.unique(np.concatenate([*run_starts, [len(block)]])).tolist()
        cumulative_counts = [
            np.r_[0, np.cumsum(~is_open[:-1] & is_non_empty)] for is_open in states
        ]

        block_id = block["line"][0].as_py()
        block_text = b"".join(to_numpy(block["text"]))
        chunk_ids = {}
        block_metadata = {
            name: block[name][0].as_py()
            for name in ("path", "size", "modified", "split")
        }
        block_metadata |= {
            "block": block_id,
            "opens": bool(states[0][-1]),
            "closes": not states[1][-1],
        }
        block_metadata["closes_properly"] = (
            block["closes_properly"][closes.argmax()].as_py() if closes.any() else None
        )
        for start, end in itertools.pairwise(run_boundaries):
            run_text = block_text[offsets[start] : offsets[end]]
            run = block_metadata | {
                "line": block_id + start,
                "text": run_text,
                "bytes": len(run_text),
            }
            for state, is_open, records_before in zip(
                QUOTE_STATES, states, cumulative_counts
            ):
                if not is_open[start]:
                    chunk_ids[state] = run["line"]
                is_complete = not (is_open[start] or is_open[end])
                run[state] = (
                    chunk_ids.get(state),
                    is_complete,
                    records_before[start],
                    records_before[end] - records_before[start],
                )
            yield run

    def split_batches(batches):
        for batch in filter(len, batches):
            paths = batch["path"]
            splits = to_numpy(batch["split"])
            line_ids = to_numpy(batch["line"])
            is_block_start = (
                to_numpy(pc.not_equal(paths[1:], paths[:-1]))
                | np.diff(splits)
                | np.diff(line_ids // max_block_lines)
            )
            block_ranges = itertools.pairwise(
                [0, *(np.flatnonzero(is_block_start) + 1).tolist(), len(batch)]
            )
            yield pa.RecordBatch.from_pylist(
                [
                    run
                    for start, end in block_ranges
                    for run in split_block(batch[start:end])
                ],
                arrow_schema,
            )

    text = col("text")
    line_columns = {
        "line": monotonically_increasing_id(),
        "text": concat(text, lit("\n")).cast("binary"),
        "is_filled": ~text.isin("", "\r"),
        "opens": opens_quote(text),
        "closes": closes_quote(text),
        "closes_properly": closes_quote_properly(text),
    }
    return lines_df.withColumns(line_columns).mapInArrow(split_batches, schema)
