"""Synthetic test data: small handwritten tables and corrupted copies of the sample tables."""

import itertools
import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.operators.skew import SMALL_INPUT_SETTING
from almoner.sources.schemas import RAW_SCHEMAS
from almoner.sources.tables import literal_table

TABLES = (*RAW_SCHEMAS, "skill_proficiency", "skill_interest")

# Simulate cluster-scale data: treat every input as too large to broadcast or to join without a skew check.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Per table: (non-nullable columns, skewed columns where one hot value fills a third of the rows).
CORRUPTION_COLUMNS = {
    "crm_contact": ((), ("phone", "mailingpostalcode", "mailingstate", "lastname")),
    "crm_opportunity": ((), ("contactid", "campaignid", "closedate")),
    "crm_campaign": ((), ("type",)),
    "crm_campaign_member": ((), ("id", "contactid", "campaignid")),
    "skill_proficiency": ((), ("skill",)),
    "skill_interest": ((), ("skill",)),
    "client_records": (
        ("change_id", "client_code", "synced_at"),
        ("client_code", "record_id", "amount", "status"),
    ),
    "org_filings": (("filing_id",), ("org_id",)),
    "org_grants": (("grant_id",), ("org_id", "funder_id")),
    "prospect_signups": (("signup_id",), ("full_name", "phone")),
}
SERIAL_COLUMNS = {
    "client_records": "change_id",
    "org_filings": "filing_id",
    "prospect_signups": "signup_id",
}

# Edge-case and malformed file contents, keyed by file name.
EDGE_CASE_FILES = {
    "account_DRXL_same_names.csv": "email,Email,email,,file_id\na@x.example,b@x.example,c@x.example,d,e\n",
    "account_DRXL_line_ends.csv": '\N{BOM}\r\n"zip",note\r\n\r\n007,"a\r\nb ""c"""\n"",lone\rreturn\n,5" nail\\',
    "old_account_MZUN_and_account_GZEB": 'status\n""\n \nNA',
    "account_MZUNx_account_MZUN": "status\npaid\n",
    "account_WUXT_open_header.csv": 'a,"b\n1,2\n',
    "account_WUXT_text_after_quote.csv": 'a,b\n1\n"x"y,2\n1,2,3\n',
    "account_BJYN_empty.csv": "",
    "skills_odd.csv": 'Topic,A. B,A. B,\nSQL, 3 ,-1,1234567890\n,2.0,+1,"4\n"\n',
    "skills_odd.csv\n": "Skill,A\nSQL,1\n",
}

# Edge-case and malformed feed documents.
EDGE_CASE_BODIES = (
    "",
    "[]",
    '{"data": {"stations": {"station_id": "hot"}}}',
    '{"last_updated": 1733100000, "data": {"stations": []}} trailing text',
    '{"data": {"stations": []}}, {"data": {"stations": []}}',
    '{"last_updated": "late", "data": {"stations": [null, 5, {}, {"station_id": 7, "num_bikes_available": 1}]}}',
    '{"data": {"stations": [{"station_id": "typed", "num_bikes_available": "3", "capacity": 2.5, "lat": 4}]}}',
    '{"data": {"stations": [{"station_id": "big", "num_bikes_available": 99999999999, "name": true, "lon": "1"}]}}',
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Decimals, dates and timestamps may be passed as strings."""
    column_names = StructType.fromDDL(schema).names
    return literal_table(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def raw_table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema, populating only the given columns."""
    return literal_table(
        spark,
        (dict(zip(columns.split(), row, strict=True)) for row in rows),
        RAW_SCHEMAS[name],
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Append each DataFrame to its raw table in ``folder`` as a single new file, and return the folder path."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"), mode="append")
    return str(folder)


def write_folder(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files at paths relative to ``folder``, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def landed_files(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    """Create a ``landed_files`` DataFrame with IDs assigned in input order, starting at 1."""
    rows = (
        (i, name, f"2024-01-01T00:00:{i:02d}", text)
        for i, (name, text) in enumerate(contents.items(), 1)
    )
    return table(spark, RAW_SCHEMAS["landed_files"], rows)


def write_empty_tables(source: str, target: Path) -> str:
    """Write empty copies of the tables. The account roster keeps its rows because it is configuration."""
    for name in TABLES:
        original = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            original if name == "account_roster" else original.slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)


def write_messy_tables(source: str, target: Path) -> str:
    """Write shuffled, multi-file copies of the tables with hot keys, extra nulls, duplicates and edge-case text."""
    rng = random.Random(7)
    for name in TABLES:
        original = pq.read_table(f"{source}/{name}.parquet")
        rows = original.to_pylist()
        if name in CORRUPTION_COLUMNS:
            rows = _corrupt_rows(name, rows, rng)
        elif name == "landed_files":
            rows += _make_edge_case_files()
        elif name == "station_feed":
            rows += _make_edge_case_documents(rng)
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], original.schema),
                folder / f"{part}.parquet",
            )
    return str(target)


def _corrupt_rows(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    non_null_columns, skewed_columns = CORRUPTION_COLUMNS[name]
    hot_row = dict(rows[1])
    for row_index, row in enumerate(rows):
        for column in row:
            if column in skewed_columns and rng.random() < 1 / 3:
                row[column] = hot_row[column]
            elif column not in non_null_columns and rng.random() < 0.06:
                row[column] = None
        if name in SERIAL_COLUMNS:
            row[SERIAL_COLUMNS[name]] = row_index
    return rows + rng.choices(rows, k=len(rows) // 10) + [hot_row] * 30


def _make_edge_case_files() -> list[dict]:
    duplicated_files = [*EDGE_CASE_FILES.items()] * 2
    return [
        {
            "file_id": i,
            "file_name": name,
            "landed_at": datetime(2024, 6, 1),
            "content": content,
        }
        for i, (name, content) in enumerate(duplicated_files)
    ]


def _make_edge_case_documents(rng: random.Random) -> list[dict]:
    def make_hot_key_report() -> dict:
        reported_at = 1733097600 + 1500 * rng.randrange(288)
        return {
            "station_id": "hot",
            "num_bikes_available": rng.choice([0, 0, 0, 4, 9]),
            "last_reported": reported_at,
        }

    skewed_bodies = [
        json.dumps({"data": {"stations": [make_hot_key_report() for _ in range(40)]}})
        for _ in range(8)
    ]
    documents = itertools.product(
        [*EDGE_CASE_BODIES, *skewed_bodies], ["station_status", "station_information"]
    )
    start = datetime(2024, 12, 2)
    return [
        {
            "fetch_id": i,
            "area": "odd",
            "object_name": feed_type,
            "fetched_at": start + timedelta(hours=i),
            "body": body,
        }
        for i, (body, feed_type) in enumerate(documents)
    ]
