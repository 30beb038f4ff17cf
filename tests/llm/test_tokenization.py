"""Tests for byte-level BPE tokenization, using tiktoken as the reference."""

import base64
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from almoner.llm import byte_pairs
from almoner.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder, encoder_for
from almoner.llm.tokenization import with_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)

TRICKY_PARTS = [*"'sdT \n\t\u3000\x1c\x85!1½é🙂", "re", "ll", "  ", " the"]
texts = st.lists(st.sampled_from(TRICKY_PARTS), max_size=14).map("".join) | st.text(
    st.characters(max_codepoint=0x600)
)


def encode(encoder, batch):
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400)
@given(batch=st.lists(texts, min_size=1, max_size=5))
def test_batch_encoding_matches_tiktoken(rank_file, library_encoding, batch):
    assert encode(encoder_for(rank_file.read_bytes()), batch) == list(
        map(library_encoding.encode_ordinary, batch)
    )


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_merge_ranks_and_unreachable_tokens(seed, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_PIECES", 40)
    rng = Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(70)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    encoder = BytePairEncoder(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
        )
    )
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    batch = ["".join(rng.choices("aabc", k=rng.randint(1, 25))) for _ in range(200)]
    assert encode(encoder, batch) == list(map(reference.encode_ordinary, batch))


def test_last_tokens_covers_every_prefix_and_is_resumable(rank_file, library_encoding):
    encoder = encoder_for(rank_file.read_bytes())
    word = "antidisestablishmentarianism"
    last_tokens = encoder.last_tokens(word.encode())
    assert list(last_tokens) == [
        library_encoding.encode_ordinary(word[: end + 1])[-1]
        for end in range(len(word))
    ]
    assert encoder.last_tokens(
        b"antidisappear", known=last_tokens[:7]
    ) == encoder.last_tokens(b"antidisappear")


@settings(max_examples=400)
@given(before=texts, old=texts, after=texts, new=texts)
def test_incremental_edit_matches_full_reencoding(
    rank_file, library_encoding, before, old, after, new
):
    ids = np.array(library_encoding.encode_ordinary(before + old + after), np.int32)
    edited = encoder_for(rank_file.read_bytes()).edit(
        ids, len(before), len(before + old), new
    )
    assert edited.tolist() == library_encoding.encode_ordinary(before + new + after)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library_encoding):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ab" * 10_000, random_text(Random(0), 2000) * 160]
        ),
        (None, "<|endoftext|>"),
        (1, ""),
    ]
    encoded_df = with_token_ids(
        with_clashing_columns(documents(spark, rows)).withColumn("token_ids", lit(0)),
        tokenizer,
    )
    actual = encoded_df.withColumn("decoded", tokenizer.decode("token_ids")).collect()
    assert len(actual) == len(rows) and keeps_clashing_columns(actual)
    for row in actual:
        assert row.token_ids == library_encoding.encode_ordinary(
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)
        assert row.decoded.decode() == (row.text or "")
    assert with_token_ids(documents(spark, []), tokenizer).collect() == []


def test_token_id_columns_support_append_and_edit(spark, tokenizer, library_encoding):
    encoded_df = with_token_ids(
        documents(spark, [None, "we are under", "one two  "]), tokenizer
    )
    ids = col("token_ids")
    edits = tokenizer.append(ids, lit("standing")), tokenizer.edit(
        ids, lit(2), lit(4), lit("'")
    )
    for text, appended, edited in encoded_df.select(
        coalesce("text", lit("")), *edits
    ).collect():
        assert appended == library_encoding.encode_ordinary(text + "standing")
        assert edited == library_encoding.encode_ordinary(text[:2] + "'" + text[4:])
