"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!...",
    "a",
    "é",
    "\x00",
    "日本語のテキスト 🙂🙂",
    "é İß",
    "12 345",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "id text_hash row node content component start count copy digest position payload "
    "_result _hits _range _guest _number _serial _salt odd.name"
).split()


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, or from plain texts with IDs assigned from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return (
        spark.createDataFrame(rows_with_ids, DOCUMENT_SCHEMA).coalesce(3).checkpoint()
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def keeps_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def words_of(text):
    return WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(rng: Random, count: int) -> str:
    return " ".join(random_words(rng, count))
