"""Score document toxicity based on statistically significant passages.

Each word's score is its log-odds minus a margin, so ordinary text scores below zero and the maximal-scoring segments
are candidate passages. Longer documents are more likely to contain a high-scoring segment by chance. An extreme-value
distribution fitted on clean documents corrects for this length bias, and Platt scaling converts the joint evidence of
the significant passages into a probability.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from almoner.llm.arrays import list_array, lengths_to_offsets, struct_array
from almoner.llm.tasks import batch_udf, whole_text, with_struct_fields
from almoner.llm.toxicity.segments import (
    GumbelTail,
    joint_evidence,
    find_maximal_segments,
)
from almoner.llm.toxicity.word_odds import WordOdds, count_words
from almoner.llm.words import TokenizedTexts
from almoner.sources.scratch import materialize, working_copies

# Maximum number of labelled training documents. Their labels are broadcast, and three values per document are
# collected to the driver.
MAX_EXAMPLES = 25_000

# A word increases a passage's score only if its log-odds exceed this margin.
WORD_MARGIN = 1.0

# A passage is significant if at most this fraction of clean texts of the same length would reach its score by chance.
SIGNIFICANCE = 0.05

# Word scores are quantized to integer thousandths, so a text's segments do not depend on which batch it is in.
SCORE_SCALE = 1000

_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, log_odds: double, expected: double>>"
)
_TOXICITY_SCHEMA = f"struct<n_words: bigint, best: double, evidence: double, score: double, toxic_passages: {_PASSAGES_SCHEMA}>"


@dataclass(frozen=True)
class Calibration:
    """Null distribution of segment scores in clean texts, and Platt scaling parameters for ``log1p(evidence)``."""

    significance: float
    tail: GumbelTail = GumbelTail(decay=1.0, log_rate=0.0)
    slope: float = 0.0
    intercept: float = -math.inf

    def judge(
        self, odds: WordOdds, texts: pa.Array, train_labels: np.ndarray | None = None
    ) -> pa.Array:
        """Score texts and find their toxic passages. Pass ``train_labels`` to score training texts leave-one-out."""
        words = TokenizedTexts(texts)
        word_scores = np.rint(
            SCORE_SCALE * (odds.log_odds(words, train_labels) - WORD_MARGIN)
        ).astype(np.int64)
        segments = find_maximal_segments(word_scores, words.offsets)
        lengths = np.diff(words.offsets)
        log_odds = segments.scores / SCORE_SCALE
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, segments.rows, log_odds)

        surprisal = self.tail.surprise(log_odds, lengths[segments.rows])
        is_significant = surprisal >= -math.log(self.significance)
        rows = segments.rows[is_significant]
        surprisal = surprisal[is_significant]
        counts = np.bincount(rows, minlength=len(texts))
        # Fall back to the top-scoring segment so that texts with no significant passage are still ranked.
        total = np.where(
            counts > 0,
            np.bincount(rows, surprisal, len(texts)),
            self.tail.surprise(maxima, lengths),
        )
        evidence = np.where(
            maxima > 0, joint_evidence(total, np.maximum(counts, 1)), 0.0
        )
        passages = struct_array(
            start=(segments.starts[is_significant] - words.offsets[rows]).astype(
                np.int32
            ),
            end=(segments.ends[is_significant] - words.offsets[rows]).astype(np.int32),
            log_odds=log_odds[is_significant],
            expected=np.exp(-surprisal),
        )
        return struct_array(
            n_words=lengths,
            best=maxima,
            evidence=evidence,
            score=_sigmoid(self.slope * np.log1p(evidence) + self.intercept),
            toxic_passages=list_array(lengths_to_offsets(counts), passages),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted word odds and their calibration, about 16 MiB in total."""

    odds: WordOdds
    calibration: Calibration


@working_copies()
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    significance: float = SIGNIFICANCE,
) -> ToxicityModel:
    """Fit a model on the full text of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` ids are used, sampled by hash. Other label values and null ids are ignored. Identical
    texts are deduplicated and treated as toxic if any copy is labelled toxic. Calibration uses leave-one-out scores.
    If there are no toxic examples, every text scores 0.
    """
    if not 0 < significance <= 0.25:
        raise ValueError("The significance level must be above 0 and at most 0.25.")
    examples = materialize(_sample_training_examples(documents, labels, max_examples))
    odds = count_words(examples)
    odds_bc = documents.sparkSession.sparkContext.broadcast(odds)

    def score_leave_one_out(calibration: Calibration, *fields: str) -> list[np.ndarray]:
        score_udf = batch_udf(
            lambda texts, y: calibration.judge(odds_bc.value, texts, y.to_numpy()),
            _TOXICITY_SCHEMA,
        )
        results = (
            with_struct_fields(examples, score_udf("text", "label"))
            .select(*fields)
            .toArrow()
        )
        return [
            column.to_numpy()
            for column in results.sort_by(
                [(field, "ascending") for field in fields]
            ).columns
        ]

    calibration = Calibration(significance)
    is_toxic, maxima, lengths = score_leave_one_out(
        calibration, "label", "best", "n_words"
    )
    calibration = replace(
        calibration,
        tail=GumbelTail.fit(maxima[is_toxic == 0], lengths[is_toxic == 0], 1.0),
    )
    if is_toxic.any():
        is_toxic, evidence = score_leave_one_out(calibration, "label", "evidence")
        slope, intercept = _fit_platt_scaling(np.log1p(evidence), is_toxic == 1)
        calibration = replace(calibration, slope=slope, intercept=intercept)
    odds_bc.destroy()
    return ToxicityModel(odds, calibration)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``toxic_passages``, without a shuffle.

    Each passage has ``start`` and ``end`` word offsets (zero-based, end exclusive), its ``log_odds``, and the number
    of passages ``expected`` to score at least as high by chance. Ties between nested passages go to the shortest.
    Text that is null or has no words gets no passages and the lowest score. Scores depend only on the text, so
    identical texts get identical scores.
    """
    odds_bc = documents.sparkSession.sparkContext.broadcast(model.odds)
    calibration = model.calibration
    toxicity = batch_udf(
        lambda texts: calibration.judge(odds_bc.value, texts), _TOXICITY_SCHEMA
    )(whole_text())
    return with_struct_fields(
        documents, toxicity.dropFields("n_words", "best", "evidence")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    scored_df = with_toxicity(documents.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("score") < threshold).select("row.*")


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample documents and return each distinct ``text`` with its ``label``. Only sampled texts are shuffled."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_df.groupBy(whole_text().alias("text")).agg(
        F.max("label").alias("label")
    )


def _fit_platt_scaling(
    values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling (1999) using Newton's method. The slope is never negative."""
    n_positive = is_positive.sum()
    targets = np.where(
        is_positive,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(values) - n_positive + 2),
    )
    intercept_only = np.array([0.0, math.log(targets.mean() / (1 - targets.mean()))])
    design = np.column_stack([values, np.ones(len(values))])
    ridge = np.diag([0.01, 1e-9])
    weights = intercept_only
    for _ in range(100):
        probs = _sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + ridge
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + ridge @ weights)
        # Damp the update: a full Newton step can overshoot when the classes are nearly separable.
        weights = weights - step / max(1.0, np.abs(step).max())
    return tuple(map(float, weights if weights[0] > 0 else intercept_only))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
