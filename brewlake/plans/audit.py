"""Watching over stored silver files: which dates lost or changed any, and
writing just those again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from brewlake.operators.reports import DAY
from brewlake.plans.silver import read_silver, silver_table, store_silver
from brewlake.session import materialize, session_conf
from brewlake.sources.snapshots import DatedTable, path_exists

FILES = StructType([StructField(DAY, DateType()), StructField("path", StringType()), StructField("length", LongType()), StructField("digest", StringType())])


def files_table(spark: SparkSession, root: str) -> DatedTable:
    """The files of each silver date as they were written."""
    return DatedTable(spark, f"{root}/silver_files", DAY, mode="replace")


def present_files(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """(date, path, length, digest) of the data files that serve silver now.
    A file that can't be read has no digest."""
    served = {d: run for d, run in silver_table(spark, f"{root}/silver").committed().items() if dates is None or d in set(map(str, dates))}
    folders = [f for f in (f"{root}/silver/run={run}/{DAY}={d}" for d, run in served.items()) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], FILES)
    # The folders are deep trees, so a job lists them.
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"}):
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
                 .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true").load(folders))
    day = F.regexp_extract("path", rf"/{DAY}=([\d-]+)/", 1).cast("date").alias(DAY)
    # Names and lengths come from the listing, so they are there for files that can't be read too.
    digests = files.select("path", F.sha2("content", 256).alias("digest"))
    return files.select(day, "path", "length").join(digests, "path", "left").select(*FILES.names)


def record_files(spark: SparkSession, root: str, dates) -> None:
    """Note the files of dates that have just been written."""
    files_table(spark, root).write(present_files(spark, root, dates), units=dates)


def build_recorded_silver(spark: SparkSession, bronze: DataFrame, root: str, rebuild=()) -> list:
    """Build silver under ``root`` as ``store_silver`` does and record the files
    of every date that was written, which are returned."""
    before = silver_table(spark, f"{root}/silver").committed()
    store_silver(spark, bronze, f"{root}/silver", rebuild=rebuild)
    written = [d for d, run in silver_table(spark, f"{root}/silver").committed().items() if before.get(d) != run]
    if written:
        record_files(spark, root, written)
    return written


def audit(spark: SparkSession, root: str) -> DataFrame:
    """(date, finding) for every recorded date: 'missing' if one of its files
    is gone, 'altered' if all are there but one has other bytes, else 'ok'."""
    recorded = files_table(spark, root).read(FILES)
    now = present_files(spark, root).select("path", F.col("digest").alias("_now"), F.lit(True).alias("_there"))
    return (recorded.join(now, "path", "left").groupBy(DAY)
            .agg(F.when(F.bool_or(F.col("_there").isNull()), "missing")
                 .when(F.bool_or(~F.col("digest").eqNullSafe(F.col("_now"))), "altered").otherwise("ok").alias("finding")))


def audit_and_repair(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """(date, finding, rows): audit silver and write damaged dates again from
    bronze.  ``rows`` is what a date holds afterwards.  The files of whole dates
    are not touched."""
    found = materialize(audit(spark, root))
    damaged = [r[0] for r in found.where("finding != 'ok'").collect()]
    if damaged:
        build_recorded_silver(spark, bronze.where(F.col("ingest_date").isin(damaged)), root, rebuild=damaged)
    rows = read_silver(spark, f"{root}/silver").groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"))
    return found.join(rows, DAY, "left").select(DAY, "finding", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
