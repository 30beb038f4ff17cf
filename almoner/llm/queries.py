"""Queries that run each operator on a full table with standard settings, returning hashes in place of long text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from almoner.llm.decontamination import with_benchmark_hits
from almoner.llm.language_id import fit_language_model, with_language_predictions
from almoner.llm.near_duplicates import cluster_near_duplicates
from almoner.llm.pii.detection import with_pii_spans
from almoner.llm.pii.patterns import PATTERNS
from almoner.llm.pii.training import fit_default_model
from almoner.llm.repeated_passages import with_repeats_removed
from almoner.llm.resampling import (
    HashedNgrams,
    fit_importance_model,
    with_sample_ranks,
    with_importance_weights,
)
from almoner.llm.sharding import with_shards
from almoner.llm.tasks import whole_text, with_struct_fields
from almoner.llm.token_counts import sentence_sections, with_token_counts
from almoner.llm.tokenization import Tokenizer
from almoner.llm.toxicity.scoring import fit_toxicity_model, with_toxicity
from almoner.llm.warc import WarcArchive
from almoner.sources.scratch import create_working_folder
from almoner.sources.tables import source_scan


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by PII kind, a hash of those matches, and all regex and model spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    regex_spans = F.filter("pii_spans", lambda span: ~span.is_learned)
    return with_pii_spans(
        source_scan(spark, data_dir, "documents"), fit_default_model(spark)
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum ``doc_id``."""
    return cluster_near_duplicates(source_scan(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    hits_df = with_benchmark_hits(
        source_scan(spark, data_dir, "documents"),
        source_scan(spark, data_dir, "benchmark"),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents_df = source_scan(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents_df.filter("NOT held_out"))
    return with_language_predictions(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    documents_df = source_scan(spark, data_dir, "documents")
    return with_struct_fields(
        documents_df, Tokenizer(spark, rank_file).round_trip("text")
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by ``rows``, so adding one requires a reshuffle."""
    metadata_df = source_scan(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(whole_text()).cast("bigint") + 1).alias("size"),
        crc32(whole_text()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return with_shards(metadata_df, shards, seed).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in a working folder by default), then read back a summary of each record."""
    archive = WarcArchive(spark, archive_dir or create_working_folder(spark))
    archive.write(source_scan(spark, data_dir, "pages"))
    return archive.summary()


def sentence_token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens by sentence. A token crossing a boundary goes to the sentence it overlaps most."""
    documents_df = source_scan(spark, data_dir, "documents")
    return with_token_counts(
        documents_df, Tokenizer(spark, rank_file), sentence_sections()
    ).select(
        "doc_id",
        "n_tokens",
        size("sections").cast("bigint").alias("n_sections"),
        "n_crossing",
        col("sections.end").alias("section_ends"),
        col("sections.n_tokens").alias("section_tokens"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_repeats_removed(
        source_scan(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(whole_text()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxic_passages(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A quarter of documents are ``held_out`` from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents_df = source_scan(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents_df, source_scan(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_toxicity(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        expr(
            "array_join(transform(toxic_passages, span -> concat_ws(':', span.start, span.end)), ',') AS passages"
        ),
    )


def importance_sample(
    spark: SparkSession, data_dir: str, percent: float = 10, seed: int = 2024
) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark and rank the sampled documents."""
    documents_df = source_scan(spark, data_dir, "documents")
    target_df = source_scan(spark, data_dir, "benchmark")
    model = fit_importance_model(
        documents_df, target_df, HashedNgrams(shortest=1, longest=1)
    )
    weighted_df = with_importance_weights(documents_df, model).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return with_sample_ranks(weighted_df, percent, seed).drop("n_words")
