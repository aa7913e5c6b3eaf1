"""Data-quality jobs over bronze snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.operators import quality as Q
from brewlake.session import run_folder
from brewlake.sources.tables import bronze_records


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows that landed after the day closed, and how late."""
    return Q.late_rows(bronze_records(spark, data_dir, ["ingest_date", "landed_at"]))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and source field: NULLs, blanks and padded values."""
    return Q.null_profile(bronze_records(spark, data_dir, SOURCE_FIELDS + ["ingest_date"]))


def state_province_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where state_province does not repeat state, with row counts."""
    return Q.state_province_mismatch(
        bronze_records(spark, data_dir, ["ingest_date", "country", "state", "state_province"]))


def coordinate_check(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per day and reason: rows by coordinate validity; rows that are not
    valid are written to a quarantine table."""
    root = out_root or run_folder(spark, "coordinate_check")
    # Two pruned scans (all columns for the few bad rows, three columns for
    # the counts) cost less than materialising the whole table once.
    (Q.coordinates(bronze_records(spark, data_dir)).where(F.col("reason") != "valid")
     .write.partitionBy("ingest_date").parquet(f"{root}/quarantine"))
    return Q.coordinate_counts(Q.coordinates(
        bronze_records(spark, data_dir, ["ingest_date", "longitude", "latitude"])))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each two source fields, how far one follows from the other, to
    see which columns are redundant."""
    return Q.column_dependencies(bronze_records(spark, data_dir, SOURCE_FIELDS))
