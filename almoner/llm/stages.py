"""Pipeline stages from raw documents to token ids. Each takes a session, its input documents and the data directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from almoner.llm.decontamination import drop_contaminated
from almoner.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    filter_by_language_score,
)
from almoner.llm.near_duplicates import drop_near_duplicates
from almoner.llm.pii.detection import redact_pii
from almoner.llm.pii.training import fit_default_model
from almoner.llm.tokenization import Tokenizer, with_token_ids
from almoner.sources.scratch import materialize_result
from almoner.sources.tables import source_scan

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop those with no letters or a low language score.

    Documents whose ``lang`` is null or ``und`` are excluded from training but still filtered. If there are no labels,
    or the column is missing, only documents with no letters are dropped.
    """
    labelled = (
        docs if "lang" in docs.columns else docs.withColumn("lang", lit(UNDETERMINED))
    )
    model = fit_language_model(labelled.filter(col("lang") != UNDETERMINED))
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's smallest ``doc_id`` once."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, source_scan(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs, fit_default_model(spark)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. A null or empty text has no tokens."""
    return with_token_ids(docs, Tokenizer(spark))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = source_scan(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs
