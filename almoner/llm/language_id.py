"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from almoner.llm.arrays import build_character_mask, code_points, struct_array
from almoner.llm.tasks import (
    batch_udf,
    map_batches,
    slice_text_batches,
    whole_text,
    with_struct_fields,
)

UNDETERMINED = "und"

LONGEST_NGRAM = 4
BUCKET_BITS = 18
SMOOTHING = 0.1

# Caps the broadcast matrix at 256 MiB, enough for 256 languages with the default bucket count.
MAX_MODEL_CELLS = 1 << 26
MAX_LANGUAGES = 1 << 14

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and a language-by-bucket matrix of log probabilities, padded with a trailing column of zeros."""

    languages: tuple[str, ...]
    bucket_bits: int
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        chars, offsets = _normalize_texts(texts)
        predictions = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = np.zeros((len(self.languages), len(texts)))
            # Buckets and offsets form a sparse CSR count matrix; multiply it by the model weights.
            for buckets in _ngram_buckets(chars, offsets, self.bucket_bits):
                for total, weights in zip(log_likelihoods, self.log_probabilities):
                    total += np.add.reduceat(weights.take(buckets), offsets[:-1])
            # Each character is counted once per n-gram length, so rescale to avoid overconfident scores.
            logits = log_likelihoods / LONGEST_NGRAM + self.log_priors[:, None]
            has_letter = np.diff(offsets) > 1
            predictions = np.where(has_letter, logits.argmax(axis=0), predictions)
            score = np.where(
                has_letter, 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0), score
            )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=score,
        )


def fit_language_model(
    documents: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``lang``. Rows are not deduplicated.

    Each task pre-aggregates its n-gram counts, so the shuffle is bounded by the model size regardless of language
    skew. Buckets unseen in training get zero weight. Without labelled rows the model has no languages. If languages
    times buckets exceeds ``MAX_MODEL_CELLS``, raises a ``ValueError`` suggesting a ``bucket_bits`` value that fits.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), whole_text().alias("text")
    )
    languages = tuple(
        sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds over {MAX_LANGUAGES} values, so it cannot be naming languages."
        )
    if len(languages) << bucket_bits > MAX_MODEL_CELLS:
        max_bits = (MAX_MODEL_CELLS // len(languages)).bit_length() - 1
        raise ValueError(
            f"A model of {len(languages)} languages is too large to broadcast. Use bucket_bits={max_bits}."
        )
    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, languages, bucket_bits),
        "cell bigint, count bigint",
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )

    counts = np.zeros((len(languages), (1 << bucket_bits) + 1))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    doc_counts = counts[:, -1]
    seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
    smoothed = counts[:, seen_buckets] + SMOOTHING
    weights = np.zeros(counts.shape, np.float32)
    weights[:, seen_buckets] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, bucket_bits, np.log(doc_counts / doc_counts.sum()), weights
    )


def with_language_predictions(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, using only the text and without a shuffle.

    A text that is null or has no letters gets ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = batch_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(documents, predict_udf(whole_text()))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a probability of at least ``min_score``."""
    scored = with_language_predictions(
        documents.select(struct("*").alias("row"), "text"), model
    )
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _count_ngrams(
    languages: tuple[str, ...], bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero counts by flat matrix index. The last matrix column holds document counts."""
    counts = np.zeros((len(languages), (1 << bits) + 1), np.int64)
    doc_counts = np.zeros(len(languages), np.int64)
    language_names = pa.array(languages, pa.string())
    for batch in slice_text_batches(batches):
        labels = pc.index_in(batch["lang"], language_names).to_numpy().astype(np.int64)
        chars, offsets = _normalize_texts(batch["text"])
        row_starts = np.repeat(labels * counts.shape[1], np.diff(offsets))
        for buckets in _ngram_buckets(chars, offsets, bits):
            np.add.at(counts.reshape(-1), row_starts + buckets, 1)
        doc_counts += np.bincount(labels, minlength=len(languages))
    counts[:, -1] = doc_counts
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.reshape(-1)[cells]})


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, pad both ends with a space and collapse each run of non-letters to a single space."""
    chars, offsets = code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    lowercased = _build_lowercase_table().take(chars)
    keep_mask = lowercased != _SPACE
    keep_mask[1:] |= lowercased[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return lowercased.take(positions), np.searchsorted(positions, offsets)


def _ngram_buckets(
    chars: np.ndarray, offsets: np.ndarray, bits: int
) -> Iterator[np.ndarray]:
    """Yield each position's hash bucket, per n-gram length. N-grams that cross a text boundary get ``2**bits``."""
    hashes = np.zeros(len(chars), np.uint32)
    for shift in range(LONGEST_NGRAM):
        shifted_chars = chars[shift:]
        hashes[: len(shifted_chars)] += shifted_chars
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.int64)
        for offset_from_end in range(1, shift + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = 1 << bits
        yield buckets


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all other characters to a space."""
    is_letter = build_character_mask(r"\p{L}")
    table = np.full(len(is_letter), _SPACE, np.uint32)
    table[is_letter] = [
        ord(chr(code_point).lower()[0])
        for code_point in np.flatnonzero(is_letter).tolist()
    ]
    return table
