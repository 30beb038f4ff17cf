"""Pipeline that turns the ``documents`` table into clean, tokenized training data.

Stage order matters. Documents in unrecognized languages are dropped first to avoid wasted work. Deduplication runs
before decontamination so that duplicates are not scanned. Decontamination runs before redaction, which could break
up a benchmark match. Only the final text is tokenized.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import stages

STAGES = [
    ("language_id", stages.identify_language),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("personal_data", stages.redact),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass all ``STAGES``, with redacted text and token IDs."""
    return stages.run_stages(spark, STAGES, sf_dir)
