"""Reading the lake's input tables.

Each table is one Parquet dataset under a data folder.  Readers select only
the columns a job needs so that the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.functions.columns import SOURCE_FIELDS

BRONZE_COLUMNS = SOURCE_FIELDS + ["ingest_date", "landed_at"]
PAGE_COLUMNS = ["page_id", "fetch_id", "run_date", "page_no", "url",
                "http_status", "fetched_at", "body"]
FETCH_COLUMNS = ["fetch_id", "run_date", "attempt", "started_at", "ended_at",
                 "endpoint", "per_page", "pages_requested", "outcome"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def bronze_records(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Landed bronze rows: 16 source fields as text, ingest_date, landed_at."""
    return read_table(spark, data_dir, "bronze_records", columns or BRONZE_COLUMNS)


def api_pages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per HTTP response of the feed."""
    return read_table(spark, data_dir, "api_pages", columns or PAGE_COLUMNS)


def fetch_runs(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per fetch attempt of an endpoint for a run date."""
    return read_table(spark, data_dir, "fetch_runs", columns or FETCH_COLUMNS)
