"""History jobs: deduplication, diffs, the current table and SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampType

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.operators import history as H
from brewlake.operators.reports import DAY
from brewlake.session import run_folder
from brewlake.sources.snapshots import DatedTable
from brewlake.sources.tables import bronze_records


def _sn(spark, data_dir):
    """Bronze rows keyed by day; content is compared exactly, nothing nulled."""
    return bronze_records(spark, data_dir).withColumnRenamed("ingest_date", DAY)


def snapshot_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day and id: the latest-landed row, ties broken by content."""
    return H.dedup_by_id(_sn(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed or changed against the previous day present."""
    return H.snapshot_diff(_sn(spark, data_dir))


def openings_closings_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and state: breweries that appeared or disappeared."""
    return H.openings_closings(_sn(spark, data_dir))


def changed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and field: breweries whose value changed since the previous day."""
    return H.changed_attributes(_sn(spark, data_dir))


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed more than once on a day: exact repeats versus conflicts."""
    return H.duplicate_records(_sn(spark, data_dir))


CURRENT_SCHEMA = StructType(
    [StructField(f, StringType()) for f in SOURCE_FIELDS]
    + [StructField("first_seen", DateType()), StructField("last_seen", DateType()),
       StructField("_landed_at", TimestampType()), StructField("is_current", BooleanType()),
       StructField("version", StringType())])


def upsert_current(spark: SparkSession, snapshot_rows: DataFrame, root: str) -> DataFrame:
    """Merge snapshot rows into the current table stored under ``root`` and
    publish the merged table as a new version.  Rerunning with the same
    rows changes nothing; dates may arrive in any order."""
    table = DatedTable(spark, root, "version", mode="replace")
    done = table.committed()
    current = table.read(CURRENT_SCHEMA).drop("version", "is_current") if done else None
    merged = H.flag_current(H.merge_current(current, H.current_rows(snapshot_rows)), H.latest_day(snapshot_rows, current))
    # One version folder: the table is replaced as a whole on every merge.
    table.write(merged.withColumn("version", F.lit("current")), units=["current"])
    return table.read(CURRENT_SCHEMA).select(*H.CURRENT_COLUMNS)


def current_breweries_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The current brewery table keyed by id, merged from every snapshot."""
    root = out_root or run_folder(spark, "current_breweries")
    return upsert_current(spark, _sn(spark, data_dir), f"{root}/current")


def brewery_history_scd2(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Versioned history: one row per run of consecutive days with equal content.
    Written as a table replaced by every full rebuild."""
    root = out_root or run_folder(spark, "brewery_history")
    hist = H.history_scd2(_sn(spark, data_dir))
    path = f"{root}/history"
    table = DatedTable(spark, path, "build", mode="replace")
    table.write(hist.withColumn("build", F.lit("full")))
    schema = StructType([StructField("id", StringType()), StructField("valid_from", DateType()),
                         StructField("valid_to", DateType()), StructField("is_latest", BooleanType())]
                        + [StructField(f, StringType()) for f in SOURCE_FIELDS if f != "id"]
                        + [StructField("build", StringType())])
    return table.read(schema).drop("build")
