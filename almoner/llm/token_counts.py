"""Per-field or per-section token counts that sum to the document's total token count.

Encoding each section separately would produce different tokens from those a model sees. Instead, each document is
encoded once, and each token's character span is joined to the sections it overlaps.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from almoner.llm.arrays import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    owners,
    concat_ranges,
    struct_array,
)
from almoner.llm.tasks import batch_udf, whole_text, with_struct_fields
from almoner.llm.tokenization import ENCODING_SLICE_BYTES, Tokenizer

# Rules for allocating a token that overlaps multiple sections. With "largest", ties go to the earliest section.
ALLOCATION_RULES = ("largest", "first", "last")

SECTIONS_SCHEMA = "array<struct<name: string, length: bigint>>"
COUNTS_SCHEMA = (
    "struct<n_tokens: bigint, n_crossing: bigint, n_unassigned: bigint, "
    "sections: array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>>"
)


def sentence_sections(text: Column | str = "text") -> Column:
    """Return one section per sentence or line, including its closing punctuation and trailing whitespace."""
    sentences = regexp_extract_all(
        whole_text(text), lit(r"(?s)(?=.)[^.!?\n]*+[.!?]*+\s*+"), 0
    )
    return transform(
        sentences, lambda sentence: _section_struct(lit("sentence"), F.length(sentence))
    )


def with_token_counts(
    documents: DataFrame, tokenizer: Tokenizer, sections: Column, rule: str = "largest"
) -> DataFrame:
    """Add each text's total ``n_tokens`` and its ``sections`` with their positions and token counts.

    ``sections`` lists the name and length (in code points) of consecutive parts of the text. A token that overlaps
    multiple sections is allocated to exactly one according to ``rule``: the one with the ``largest`` overlap, the
    ``first`` or the ``last``. ``n_crossing`` counts these tokens. Text after the last section is treated as an extra
    section whose tokens are reported in ``n_unassigned``, so the counts always sum to ``n_tokens``.

    Sections are truncated at the end of the text, a null or negative length is treated as 0, an empty section gets no
    tokens, and a null list has no sections. Null text is treated as empty.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}.")
    count_udf = batch_udf(
        partial(_count_batch_tokens, tokenizer, rule),
        COUNTS_SCHEMA,
        ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(
        documents, count_udf(whole_text(), sections.cast(SECTIONS_SCHEMA))
    )


def with_field_token_counts(
    records: DataFrame,
    tokenizer: Tokenizer,
    fields: Mapping[str, Column],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate named fields into ``text`` and apply ``with_token_counts`` with one section per field.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    *leading, last = map(whole_text, fields.values())
    parts = [*(concat(value, lit(separator)) for value in leading), last]
    sections = array(
        *(
            _section_struct(lit(name), F.length(part))
            for name, part in zip(fields, parts)
        )
    )
    concatenated_df = records.withColumns(
        {"text": concat(*parts), "sections": sections}
    )
    return with_token_counts(concatenated_df, tokenizer, col("sections"), rule)


def _section_struct(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


def _count_batch_tokens(
    tokenizer: Tokenizer, rule: str, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    """Compute a ``COUNTS_SCHEMA`` struct per text, using batch-wide offsets for texts, tokens and sections."""
    ids, token_offsets = tokenizer.encoder.encode(texts)
    token_starts, token_ends = tokenizer.encoder.character_spans(ids)
    text_offsets = np.append(0, token_ends)[token_offsets]

    section_offsets = list_offsets(sections)
    names, lengths = sections.flatten().flatten()
    rows = owners(np.diff(section_offsets))
    text_lengths = np.diff(text_offsets)[rows]
    bounds = lengths_to_offsets(
        np.clip(lengths.fill_null(0).to_numpy(), 0, text_lengths)
    )
    starts, ends = (
        np.minimum(pos - bounds[section_offsets[rows]], text_lengths)
        for pos in (bounds[:-1], bounds[1:])
    )

    # Append one extra interval per text to cover anything after its last section.
    interval_ends = np.insert(
        text_offsets[rows] + ends, section_offsets[1:], text_offsets[1:]
    )
    assigned_intervals, crossing = _allocate_tokens(
        token_starts, token_ends, interval_ends, rule
    )
    counts = np.bincount(assigned_intervals, minlength=len(interval_ends))
    section_counts = struct_array(
        name=names, start=starts, end=ends, n_tokens=counts[np.arange(len(rows)) + rows]
    )
    return struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=np.diff(np.searchsorted(crossing, token_offsets)),
        n_unassigned=counts[section_offsets[1:] + np.arange(len(texts))],
        sections=list_array(section_offsets, section_counts),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, interval_ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to consecutive intervals. Return each token's interval and the indices of crossing tokens."""
    first = np.searchsorted(interval_ends, starts, "right")
    last = np.searchsorted(interval_ends, ends, "left")
    crossing = np.flatnonzero(first != last)
    if rule == "largest":
        counts = last[crossing] - first[crossing] + 1
        token = np.repeat(crossing, counts)
        interval = concat_ranges(first[crossing], counts)
        bounds = np.append(0, interval_ends)
        overlap = np.minimum(ends[token], bounds[interval + 1]) - np.maximum(
            starts[token], bounds[interval]
        )
        first[crossing] = interval[
            np.lexsort((-overlap, token))[lengths_to_offsets(counts)[:-1]]
        ]
    return last if rule == "last" else first, crossing
