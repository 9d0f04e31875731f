"""Landing-zone readers.

Landing extracts arrive either as headered CSV files (every column text) or
as Parquet tables with text business columns and a ``LoadedAt`` timestamp.
Both readers return lazy DataFrames; filters and projections applied later
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "raw_customer", "raw_agent", "raw_product", "raw_date", "raw_policy",
    "raw_claim", "raw_incident", "raw_renewal", "raw_transaction",
)


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """A landing table stored as Parquet under ``landing_dir``."""
    return spark.read.parquet(landing_path(landing_dir, name))


def read_landing_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A headered landing CSV with every column read as text.

    Comma separated, UTF-8, permissive; an empty field reads as NULL.  No
    schema is inferred, so identifiers keep their leading zeros, and padding
    is kept for the cleaners to judge.  One line is one record, so a large file
    is split over many tasks.  Where quoted values hold line breaks (free-text
    descriptions, addresses), pass ``multiline=True``; each file is then read
    in one task, so such extracts should arrive as many files.
    """
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "false")
            .option("mode", "PERMISSIVE")
            .option("multiLine", str(multiline).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
