"""Dated tables: one folder per date, published only when complete.

Layout under a table root::

    <root>/run=<R>/<date_col>=<D>/<k1>=.../<k2>=.../part-*.<fmt>   data
    <root>/_schemas/<R>                                           columns of run R
    <root>/_commits/<D>/<R>                                       marker

A Spark job writes every pending date of a run in one pass into a new run
folder, so nothing existing is touched.  Only after the job has committed does the run
write one empty marker per date.  Readers follow the markers: data without a
marker -- a run that crashed half way -- is never read, and a rerun writes a
fresh run folder, so no partition of a failed run can leak into the result.

``mode="once"``: the first committed run of a date wins and later runs skip
that date (bronze, silver).  ``mode="replace"``: the latest committed run
wins (gold reports), so every run replaces the day's table as a whole.
Unreferenced run folders are left for a retention job; nothing is deleted.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brewlake.functions.columns import quoted
from brewlake.session import new_run_id, session_conf


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (never overwrites an existing one)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that holds a text."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class DatedTable:
    """A table of dated snapshots with write-once or replace semantics."""

    def __init__(self, spark: SparkSession, root: str, date_col: str,
                 fmt: str = "parquet", partition_by=(), mode: str = "once",
                 options: dict | None = None):
        if mode not in ("once", "replace"):
            raise ValueError("mode must be 'once' or 'replace'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_col = date_col
        self.fmt = fmt
        self.partition_by = list(partition_by)
        self.mode = mode
        self.options = dict(options or {})

    # -- markers -----------------------------------------------------------
    def committed(self) -> dict[str, str]:
        """Committed run per date (first run for 'once', last for 'replace')."""
        out = {}
        for d in list_names(self.spark, f"{self.root}/_commits"):
            runs = list_names(self.spark, f"{self.root}/_commits/{d}")
            if runs:
                out[d] = runs[0] if self.mode == "once" else runs[-1]
        return out

    def stored_schemas(self) -> dict[str, StructType | None]:
        """The schema that each committed date was written with; None if it
        is not known."""
        done = self.committed()
        known = set(list_names(self.spark, f"{self.root}/_schemas")) & set(done.values())
        schemas = {run: StructType.fromJson(json.loads(read_text(self.spark, f"{self.root}/_schemas/{run}"))) for run in known}
        return {d: schemas.get(run) for d, run in done.items()}

    def unreferenced_runs(self) -> list[str]:
        """Run folders no date serves: runs that crashed before publishing
        and runs replaced by later ones.  Listed for a retention job to
        remove; this class never deletes anything."""
        served = set(self.committed().values())
        marked = {r for d in list_names(self.spark, f"{self.root}/_commits")
                  for r in list_names(self.spark, f"{self.root}/_commits/{d}")}
        keep = served | (marked if self.mode == "once" else set())
        runs = [n[len("run="):] for n in list_names(self.spark, self.root) if n.startswith("run=")]
        return [f"{self.root}/run={r}" for r in runs if r not in keep]

    def is_complete(self, date) -> bool:
        return str(date) in self.committed()

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, sort_within=None, units=None) -> dict:
        """Write every date of ``df``; returns {'run', 'written', 'skipped'}.

        ``units`` lists the dates ``df`` holds when the caller knows them
        cheaply; otherwise one distinct pass finds them.  In 'once' mode
        dates already committed are filtered out before the write (the
        check comes first, so no work is wasted on them)."""
        if units is None:
            units = [r[0] for r in df.select(self.date_col).distinct().collect()]
        dates = sorted(str(u) for u in units)
        skipped = []
        if self.mode == "once":
            done = self.committed()
            skipped = [d for d in dates if d in done]
            dates = [d for d in dates if d not in done]
            if not dates:
                return {"run": None, "written": [], "skipped": skipped}
            if skipped:
                df = df.where(F.col(self.date_col).cast("string").isin(dates))
        if not dates:
            return {"run": None, "written": [], "skipped": skipped}
        run = new_run_id()
        self.write_files(df, run, sort_within, single=len(dates) == 1)
        write_text(self.spark, f"{self.root}/_schemas/{run}", df.schema.json())
        for d in dates:
            touch(self.spark, f"{self.root}/_commits/{d}/{run}")
        return {"run": run, "written": dates, "skipped": skipped}

    def write_files(self, df: DataFrame, run: str, sort_within=None, single: bool = False) -> None:
        """Write the rows of ``df`` as the data of a run.  Nobody reads them
        before ``write`` has marked their dates.  ``single`` says that all rows
        are of one date."""
        keys = [self.date_col, *self.partition_by]
        staged, settings = df, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        if sort_within:
            # Order within each date as the report defines; a date with many
            # rows is cut into several files that follow the same order.
            staged = staged.repartitionByRange(self.date_col, *sort_within).sortWithinPartitions(
                self.date_col, *sort_within)
        elif not single or self.partition_by:
            # Rebalance on the folder keys: each folder is written by one
            # task unless it is hot, in which case AQE splits it over
            # several.  Coalescing is off for this write (below) so that
            # many small folders spread over all shuffle partitions instead
            # of being merged into a few tasks that create every file.
            # In a deep tree the folders of one parent stay together: each
            # task creates the whole path to its folders, and what only one
            # task wrote is published by moving the parent.
            staged = staged.hint("rebalance", *(keys[:-1] if len(keys) > 2 else keys))
            if self.partition_by:
                # A share of many small folders that is split has a file of
                # each folder in every piece, so only large ones are split.
                settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "256m"
        else:
            # Rows of a single folder are written where they are, since all of
            # them would have to move to be dealt out again.
            settings = {}
        with session_conf(self.spark, settings):
            (staged.write.format(self.fmt).options(**self.options)
             .partitionBy(*keys).save(f"{self.root}/run={run}"))

    # -- reading -----------------------------------------------------------
    def read(self, schema: StructType, dates=None) -> DataFrame:
        """Committed rows of every (or the given) date, typed by ``schema``
        (which names the date and partition columns too)."""
        done = self.committed()
        if dates is not None:
            wanted = {str(d) for d in dates}
            done = {d: r for d, r in done.items() if d in wanted}
        # The filter lets Spark see that the table is empty, so it drops joins with it.
        empty = self.spark.createDataFrame([], schema).where(F.lit(False))
        if not done:
            return empty
        # A committed date with no rows has a marker but no folder.
        present = {r: set(list_names(self.spark, f"{self.root}/run={r}")) for r in set(done.values())}
        paths = [f"{self.root}/run={r}/{self.date_col}={d}" for d, r in sorted(done.items())
                 if f"{self.date_col}={d}" in present[r]]
        if not paths:
            return empty
        read_schema = StructType(list(schema.fields) + [StructField("run", StringType())])
        # Folders partitioned below the date hold deep trees (one folder per
        # city for silver); list them with a distributed job rather than
        # one by one on the driver.
        listing = ({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"}
                   if self.partition_by else {})
        with session_conf(self.spark, listing):
            df = (self.spark.read.format(self.fmt).options(**self.options)
                  .option("basePath", self.root).schema(read_schema).load(paths))
        return df.select(*[quoted(f.name) for f in schema.fields])
