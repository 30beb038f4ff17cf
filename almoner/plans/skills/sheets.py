"""Read and unpivot skill sheets. A sheet has one row per skill and one column per person in its header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    when,
)

from almoner.functions.csv_text import field_value
from almoner.functions.text import quoted
from almoner.operators.reshape import unpivot_matrix
from almoner.sources.csv_files import csv_scan_records, csv_scan_strings
from almoner.sources.drop_folder import DropFolder
from almoner.sources.files import FileSystem
from almoner.sources.landing import file_regex_select, explode_records, parse_files
from almoner.sources.tables import catalog_name, source_scan

# Proficiency levels and their labels.
LEVEL_LABELS = {1: "Beginner", 2: "Intermediate", 3: "Advanced", 4: "Expert"}
TOP_LEVEL = max(LEVEL_LABELS)

SHEET_FILE_PATTERN = r"(?s)\Askills_.*\.csv\z"
INTEGER_PATTERN = r"\A *-?[0-9]{1,9} *\z"


def level_label(level: Column) -> Column:
    """Return the label for a level, or null if the level is outside 1 to 4."""
    return coalesce(
        *(when(level == number, label) for number, label in LEVEL_LABELS.items())
    )


def unpivot_proficiency(sheet: DataFrame) -> DataFrame:
    """Unpivot the sheet into one row of ``skill``, ``person`` and ``proficiency`` per cell."""
    return unpivot_matrix(sheet, "person", "proficiency")


def unpivot_interest(sheet: DataFrame) -> DataFrame:
    """Unpivot the sheet into one row of ``skill``, ``person`` and ``flag`` per cell."""
    return unpivot_matrix(sheet, "person", "flag")


@dataclass(frozen=True)
class SkillSheets:
    """Lazy access to the proficiency and interest sheets, in wide and long format.

    Each is read from its CSV export, such as ``skill_interest.csv``, if one exists, and otherwise from its raw table.
    """

    spark: SparkSession
    data_dir: str

    @property
    def proficiency_sheet(self) -> DataFrame:
        return self._sheet("skill_proficiency")

    @property
    def interest_sheet(self) -> DataFrame:
        return self._sheet("skill_interest")

    @property
    def proficiency(self) -> DataFrame:
        return unpivot_proficiency(self.proficiency_sheet)

    @property
    def interest(self) -> DataFrame:
        return unpivot_interest(self.interest_sheet)

    def _sheet(self, name: str) -> DataFrame:
        csv_path = f"{self.data_dir}/{name}.csv"
        if not catalog_name(self.data_dir, name) and FileSystem(
            self.spark, csv_path
        ).exists(csv_path):
            return read_sheet(self.spark, csv_path)
        return source_scan(self.spark, self.data_dir, name)


def filter_held_skills(cells: DataFrame) -> DataFrame:
    """Keep the proficiency cells at beginner level or above."""
    return cells.filter("proficiency >= 1")


def filter_wanted_skills(cells: DataFrame) -> DataFrame:
    """Keep the interest cells whose flag is exactly 1, meaning the person wants to learn the skill."""
    return cells.filter("flag = 1")


def expand_levels(cells: DataFrame) -> DataFrame:
    """Explode a cell at level p into one row per level from 1 to p. Nulls and levels below 1 are left unchanged."""
    levels = expr("if(proficiency > 1, sequence(1, proficiency), array(proficiency))")
    return cells.withColumn("proficiency", explode(levels))


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet's CSV export in wide format. The first column is treated as the skill, regardless of its header."""
    raw_df = csv_scan_strings(spark, path)
    skill_column, *person_columns = raw_df.columns
    parsed_columns = (
        _parse_integer(col(quoted(person))).alias(person) for person in person_columns
    )
    return raw_df.select(col(quoted(skill_column)).alias("skill"), *parsed_columns)


def read_sheet_cells(spark: SparkSession, path: str, value_column: str) -> DataFrame:
    """Read CSV exports in long format, preserving person names verbatim even if a header has duplicates."""
    return _unpivot_records(csv_scan_records(spark, path), value_column).drop(
        "column_no"
    )


def parse_sheet_cells(files: DataFrame | DropFolder) -> DataFrame:
    """Parse landed sheets into long format, skipping malformed files. Person columns may differ between sheets."""
    if isinstance(files, DropFolder):
        parsed_files = files.csv_files(SHEET_FILE_PATTERN)
    else:
        parsed_files = parse_files(file_regex_select(files, SHEET_FILE_PATTERN))
    return _unpivot_records(
        explode_records(parsed_files, "file_id", "header"),
        "proficiency",
        "file_id",
        "record_no",
    )


def _unpivot_records(
    records: DataFrame, value_column: str, *id_columns: str
) -> DataFrame:
    cells = records.select(
        *id_columns,
        field_value(col("fields")[0]).alias("skill"),
        posexplode(arrays_zip("header", "fields")).alias("position", "cell"),
    )
    return cells.filter("position > 0").select(
        *id_columns,
        (col("position") + 1).alias("column_no"),
        "skill",
        col("cell.header").alias("person"),
        _parse_integer(col("cell.fields")).alias(value_column),
    )


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
