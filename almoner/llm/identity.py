"""Composite document keys for data in which ``doc_id`` may be null or duplicated.

A document's key is its id and a hash of its text. Rows with the same key are the same document, rows that share
only the id are ordered by the hash, and a null id is treated as the largest possible id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from almoner.llm.tasks import whole_text
from almoner.operators.skew import find_hot_keys, salted_join

DOC_KEY_COLUMNS = ["id", "text_hash"]
DOC_KEY_SCHEMA = "id bigint, text_hash bigint"

NULL_ID = (1 << 63) - 1


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``id``, ``text_hash`` and ``text`` of each row. None of these columns contains nulls."""
    return documents.select(*_doc_key_exprs(), whole_text().alias("text"))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid column name collisions, and add its ``id`` and ``text_hash``."""
    return documents.select(struct("*").alias("row"), *_doc_key_exprs())


def join_on_doc_key(
    keyed_df: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the document key, salting hot keys. ``annotations`` must have at most one row per key."""
    return salted_join(
        keyed_df, annotations, DOC_KEY_COLUMNS, how, find_hot_keys(keyed_df, ["id"])
    )


def with_annotations(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``annotations``, which must be unique on ``DOC_KEY_COLUMNS``."""
    annotation_columns = [
        name for name in annotations.columns if name not in DOC_KEY_COLUMNS
    ]
    return join_on_doc_key(
        select_keyed_rows(documents.drop(*annotation_columns)), annotations, "left"
    ).select("row.*", *annotation_columns)


def _doc_key_exprs() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID))
    return [doc_id.alias("id"), xxhash64(coalesce("text", lit(""))).alias("text_hash")]
