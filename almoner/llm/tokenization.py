"""Encode documents as byte-level BPE token ids, edit the encoded form, and decode it, all without a shuffle."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, greatest, lit, size

from almoner.llm.arrays import list_array, list_offsets, struct_array
from almoner.llm.byte_pairs import BytePairEncoder, encoder_for
from almoner.llm.tasks import batch_udf, whole_text
from almoner.operators.reshape import with_column_computed_once

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 << 20

# Each distinct piece is looked up once per slice, so larger slices save more lookups.
ENCODING_SLICE_BYTES = 1 << 20


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary, which defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}."
            )
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary.")
        self._ranks = spark.sparkContext.broadcast(path.read_bytes())

    @property
    def encoder(self) -> BytePairEncoder:
        """The encoder for the current process."""
        return encoder_for(self._ranks.value)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array."""
        return batch_udf(self._encoded, "array<int>", ENCODING_SLICE_BYTES)(
            whole_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Nulls produce no bytes, and an out-of-vocabulary id fails the job."""
        return batch_udf(lambda id_lists: self.encoder.decode(id_lists), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's ``token_ids`` and their ``decoded`` bytes, using a single Python UDF call."""
        schema = "struct<token_ids: array<int>, decoded: binary>"
        return batch_udf(self._encoded_and_decoded, schema, ENCODING_SLICE_BYTES)(
            whole_text(text)
        )

    def edit(
        self, ids: Column | str, start: Column, end: Column, replacement: Column | str
    ) -> Column:
        """Replace the code points from ``start`` to ``end`` in an encoded text and return the updated token ids.

        Equivalent to calling ``encode`` on the edited text, but only the words at the edit are re-encoded. Positions
        are zero-based and clamped to the text, with null meaning its end. A null replacement is treated as empty.
        """
        end_sentinel = lit(1 << 31)
        start_pos = greatest(coalesce(start, end_sentinel), lit(0)).cast("bigint")
        end_pos = greatest(coalesce(end, end_sentinel), start_pos).cast("bigint")
        return batch_udf(self._edited, "array<int>")(
            ids, start_pos, end_pos, whole_text(replacement)
        )

    def append(self, ids: Column | str, suffix: Column | str) -> Column:
        """Append ``suffix`` to an encoded text and return the updated token ids."""
        return self.edit(ids, lit(None), lit(None), suffix)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encoder.encode(texts)
        return list_array(offsets, ids)

    def _encoded_and_decoded(self, texts: pa.Array) -> pa.Array:
        ids = self._encoded(texts)
        return struct_array(token_ids=ids, decoded=self.encoder.decode(ids))

    def _edited(self, id_lists: pa.Array, *edit_columns: pa.Array) -> pa.Array:
        rows = np.split(id_lists.flatten().to_numpy(), list_offsets(id_lists)[1:-1])
        edited_ids = map(
            self.encoder.edit, rows, *(column.to_pylist() for column in edit_columns)
        )
        return pa.array(list(edited_ids), pa.list_(pa.int32()))


def with_token_ids(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and their count, ``n_tokens``, for each full text. Null or empty text has no tokens."""
    encoded_df = with_column_computed_once(
        documents, "token_ids", tokenizer.encode("text")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))
