"""Reading the service's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the ingestion service.
API_FETCHES = "api_fetches"
RAW_ENVELOPES = "raw_envelopes"
PERSON_RECORDS = "person_records"
LOAD_ATTEMPTS = "load_attempts"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
