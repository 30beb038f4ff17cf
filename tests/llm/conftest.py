"""Fixtures for the vocabulary and tokenizer under test, with tiktoken as the reference implementation."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import settings

from almoner.llm.byte_pairs import SPLIT_PATTERN
from almoner.llm.tokenization import DEFAULT_RANK_FILE, Tokenizer

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def rank_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark, rank_file):
    return Tokenizer(spark, str(rank_file))


@pytest.fixture(scope="session")
def library_encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
