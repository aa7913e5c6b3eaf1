"""Report jobs over the daily bronze snapshots (gold and analytics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from brewlake.operators import reports as R
from brewlake.plans.silver import read_silver, silver_build
from brewlake.session import materialize, run_folder
from brewlake.sources.snapshots import DatedTable
from brewlake.sources.tables import bronze_records


def _snapshots(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return R.snapshots(bronze_records(spark, data_dir, columns + ["ingest_date"]))


def report_schema(report: R.GoldReport) -> StructType:
    types = {R.DAY: DateType(), R.COUNT: LongType()}
    if report.share:
        types[report.share] = DoubleType()
    return StructType([StructField(c, types.get(c, StringType())) for c in report.columns])


def gold_table(spark: SparkSession, root: str, report: R.GoldReport) -> DatedTable:
    """A gold report: one folder per day, replaced as a whole on every run."""
    return DatedTable(spark, f"{root}/{report.name}", R.DAY, mode="replace")


def publish_report(spark: SparkSession, df: DataFrame, report: R.GoldReport, root: str,
                   days: list | None = None) -> DataFrame:
    """Write each day's report sorted in the report's order, replacing the
    day's previous table; returns the published rows in that order.
    ``days`` names the days the report holds when known cheaply (otherwise
    one pass over the report finds them)."""
    table = gold_table(spark, root, report)
    table.write(df.select(*report.columns), sort_within=report.order(), units=days)
    return R.sort_report(table.read(report_schema(report)), report)


def _gold(spark, data_dir, report, out_root):
    sn = _snapshots(spark, data_dir, report.keys)
    root = out_root or run_folder(spark, report.name)
    # The days come from a one-column scan, not from a second aggregation.
    days = [r[0] for r in bronze_records(spark, data_dir, ["ingest_date"]).distinct().collect()]
    return publish_report(spark, R.gold_report(sn, report), report, f"{root}/gold", days)


def gold_by_type(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Count and share of the day's total per brewery type."""
    return _gold(spark, data_dir, R.GOLD_BY_TYPE, out_root)


def gold_by_city(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Count and share per (country, state, city)."""
    return _gold(spark, data_dir, R.GOLD_BY_CITY, out_root)


def gold_by_state(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Count and share per (country, state)."""
    return _gold(spark, data_dir, R.GOLD_BY_STATE, out_root)


def gold_by_state_type(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Count per (country, state, brewery type), sorted by state."""
    return _gold(spark, data_dir, R.GOLD_BY_STATE_TYPE, out_root)


def gold_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per country: the coarsest location report."""
    sn = _snapshots(spark, data_dir, ["country"])
    return R.sort_report(R.gold_report(sn, R.GOLD_BY_COUNTRY), R.GOLD_BY_COUNTRY)


def all_reports_one_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four gold reports from one pass, tagged by report."""
    return R.all_reports(_snapshots(spark, data_dir, R.ONE_SCAN_KEYS))


def gold_rollup_check(spark: SparkSession, data_dir: str, silver_root: str | None = None) -> DataFrame:
    """Per day: do bronze, published silver and every gold report agree in
    row counts, and do the reports roll up into one another?  Silver is read
    from ``silver_root``, or built for the check if none is given."""
    bronze = bronze_records(spark, data_dir)
    sn = R.snapshots(bronze)
    everything = materialize(R.all_reports(sn))
    published = read_silver(spark, silver_root) if silver_root else silver_build(spark, data_dir)
    bronze_rows = bronze.groupBy(F.col("ingest_date").alias(R.DAY)).agg(F.count(F.lit(1)).alias("_b"))
    silver_rows = materialize(published.groupBy(R.DAY).agg(F.count(F.lit(1)).alias("_s")))

    def part(report):
        return everything.where(F.col("report") == report.name)

    def rolled(report, keys):
        return part(report).groupBy(R.DAY, *keys).agg(F.sum(R.COUNT).alias("_x"))

    def mismatches(name, left, right, keys):
        a = left.select(F.col(R.DAY).alias("_ad"), *[F.col(k).alias(f"_a_{k}") for k in keys],
                        F.col("_x").alias("_a"))
        b = right.select(F.col(R.DAY).alias("_bd"), *[F.col(k).alias(f"_b_{k}") for k in keys],
                         F.col("_x").alias("_y"))
        cond = [F.col("_ad") == F.col("_bd")] + [F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in keys]
        j = a.join(b, cond, "full").select(F.coalesce("_ad", "_bd").alias(R.DAY), "_a", "_y")
        bad = j.groupBy(R.DAY).agg(F.count_if(~F.col("_a").eqNullSafe(F.col("_y"))).alias("actual"))
        return (bronze_rows.join(bad, R.DAY, "left")
                .select(R.DAY, F.lit(name).alias("check_name"), F.lit(0).cast("long").alias("expected"),
                        F.coalesce("actual", F.lit(0)).cast("long").alias("actual")))

    totals = []
    for name, report in [("type_total", R.GOLD_BY_TYPE), ("city_total", R.GOLD_BY_CITY),
                         ("state_total", R.GOLD_BY_STATE), ("state_type_total", R.GOLD_BY_STATE_TYPE)]:
        s = part(report).groupBy(R.DAY).agg(F.sum(R.COUNT).alias("_x"))
        totals.append(bronze_rows.join(s, R.DAY, "left").select(
            R.DAY, F.lit(name).alias("check_name"), F.col("_b").cast("long").alias("expected"),
            F.coalesce("_x", F.lit(0)).cast("long").alias("actual")))
    silver = bronze_rows.join(silver_rows, R.DAY, "left").select(
        R.DAY, F.lit("silver_rows").alias("check_name"), F.col("_b").cast("long").alias("expected"),
        F.coalesce("_s", F.lit(0)).cast("long").alias("actual"))
    state = rolled(R.GOLD_BY_STATE, ["country", "state"])
    checks = [silver, *totals,
              mismatches("city_to_state", state, rolled(R.GOLD_BY_CITY, ["country", "state"]),
                         ["country", "state"]),
              mismatches("state_type_to_state", state,
                         rolled(R.GOLD_BY_STATE_TYPE, ["country", "state"]), ["country", "state"]),
              mismatches("state_type_to_type", rolled(R.GOLD_BY_TYPE, ["brewery_type"]),
                         rolled(R.GOLD_BY_STATE_TYPE, ["brewery_type"]), ["brewery_type"])]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


def type_share_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of brewery types inside each state: count and percent of the state."""
    return R.type_share_within_state(_snapshots(spark, data_dir, ["country", "state", "brewery_type"]))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cities with most breweries per state and day, ties kept."""
    return R.top_cities_per_state(_snapshots(spark, data_dir, ["country", "state", "city"]))


def closed_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings marked closed per state and day."""
    return R.closed_share_by_state(_snapshots(spark, data_dir, ["country", "state", "brewery_type"]))


def type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brewery type's count per day with the change from the previous day."""
    return R.type_trend(_snapshots(spark, data_dir, ["brewery_type"]))


def state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's count per day with the change from the previous day."""
    return R.state_trend(_snapshots(spark, data_dir, ["country", "state"]))


def distinct_breweries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and exact distinct brewery ids per state and day."""
    return R.distinct_ids_by_state(_snapshots(spark, data_dir, ["country", "state", "id"]))


def approx_distinct_breweries_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and a HyperLogLog++ estimate of distinct ids per state and day."""
    return R.distinct_ids_by_state(_snapshots(spark, data_dir, ["country", "state", "id"]), approx=True)


def approx_city_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of listings per city, per
    country and day."""
    return R.city_size_quantiles(_snapshots(spark, data_dir, ["country", "state", "city"]))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places holding at least one percent of all listings ever."""
    return R.heavy_places(_snapshots(spark, data_dir, ["country", "state", "city"]))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used in more than one (country, state)."""
    return R.city_name_collisions(_snapshots(spark, data_dir, ["country", "state", "city"]))


def addresses_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brewery name with all its addresses per day: businesses with
    several sites have more than one."""
    return R.addresses_by_name(_snapshots(spark, data_dir, ["name", "country", "state", "city", "address_1"]))
