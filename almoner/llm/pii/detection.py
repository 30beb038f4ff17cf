"""PII detection and redaction for documents. No shuffle is needed, and the model has a fixed size."""

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from almoner.llm.pii.crf import SemiMarkovCrf
from almoner.llm.pii.patterns import Span, may_have_spans, find_pattern_spans
from almoner.llm.pii.segments import Lattice
from almoner.llm.tasks import batch_udf, whole_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_learned: boolean>>"

_SLICE_BYTES = 1 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_learned": pa.bool_(),
    }
)


def with_pii_spans(documents: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Add the ``pii_spans`` of each full text, as zero-based, end-exclusive code point offsets.

    Pattern spans come first and are always kept; those of different kinds may overlap. The model labels the text
    between them, and its spans, marked ``is_learned``, never overlap another span. Both groups are ordered by kind,
    as listed in ``PATTERNS`` and the model, then by start. A null or empty text has no spans. An entity is omitted
    unless it scores higher than leaving its tokens unlabelled, and ties between kinds go to the first kind.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def find_spans(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row, _, pattern_spans, model_spans in _detect_spans(
            texts, broadcast_model.value
        ):
            spans[row] = [(*span, False) for span in pattern_spans] + [
                (*span, True) for span in model_spans
            ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return documents.withColumn(
        "pii_spans", batch_udf(find_spans, SPANS_SCHEMA, _SLICE_BYTES)(whole_text())
    )


def redact_pii(documents: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Replace each span that ``with_pii_spans`` detects in ``text`` with a placeholder for its kind, like ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the earliest span, or the longest on a tie. No rows
    are dropped, and a text that is null or contains no PII is unchanged.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text, pattern_spans, model_spans in _detect_spans(
            texts, broadcast_model.value
        ):
            if pattern_spans or model_spans:
                gaps = _iter_gaps(pattern_spans + model_spans, len(text))
                redacted[row] = "".join(
                    text[start:end] + (kind and f"[{kind.upper()}]")
                    for start, end, kind in gaps
                )
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text",
        coalesce(batch_udf(redact, "string", _SLICE_BYTES)(whole_text()), "text"),
    )


def _detect_spans(
    texts: pa.Array, model: SemiMarkovCrf
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Return the row index, text, pattern spans and model spans for each text."""
    strings = texts.to_pylist()
    pattern_spans = [
        find_pattern_spans(text) if may_match else []
        for text, may_match in zip(strings, may_have_spans(texts))
    ]
    model_spans = [[] for _ in strings]
    sequences = [
        (row_spans, (text, start, end))
        for text, spans, row_spans in zip(strings, pattern_spans, model_spans)
        for start, end, _ in _iter_gaps(spans, len(text))
    ]
    lattice = Lattice(map(itemgetter(1), sequences))
    for first, last, label in sorted(model.decode(lattice), key=itemgetter(2)):
        row_spans, _ = sequences[lattice.stretch[first]]
        row_spans.append(
            (
                model.kinds[label - 1],
                int(lattice.starts[first]),
                int(lattice.ends[last]),
            )
        )
    return zip(range(len(strings)), strings, pattern_spans, model_spans)


def _iter_gaps(spans: list[Span], text_length: int) -> Iterator[tuple[int, int, str]]:
    """Yield the start and end of each gap around the spans, and the kind of the span that follows it, if any."""
    covered_end = 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= covered_end:
            yield covered_end, start, kind
        covered_end = max(covered_end, end)
    yield covered_end, text_length, ""
