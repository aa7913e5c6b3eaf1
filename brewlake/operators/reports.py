"""Counting reports over daily snapshots.

A snapshot is every bronze row of one ingest date; every row counts,
repeats included.  Values are never trimmed or case-folded; only an empty
country, state or city is read as NULL, and NULL keys form their own group.

Counts are grouped aggregations (partial aggregation before the shuffle, so
a hot key costs one row per map task).  A share divides by the day's total,
a window sum over the day's aggregated groups, so each report scans its
input once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlake.functions.columns import pct, with_location_nulls

DAY = "dt_ingestao"
COUNT = "qtd_cervejarias"

# Output names of the report keys.
KEY_NAMES = {"country": "pais", "state": "estado", "city": "cidades",
             "brewery_type": "tipo_cervejarias"}


def snapshots(bronze: DataFrame) -> DataFrame:
    """Bronze rows as snapshot rows: ``dt_ingestao`` and '' read as NULL in
    the location keys."""
    return with_location_nulls(bronze.withColumnRenamed("ingest_date", DAY))


def count_by(df: DataFrame, keys: list[str], per: str = DAY, name: str = COUNT) -> DataFrame:
    """Row count per day and observed key combination."""
    return df.groupBy(per, *keys).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, share: str, per: str = DAY, measure: str = COUNT) -> DataFrame:
    """Add ``share`` = count / day total * 100 (division first, unrounded).
    The total is a window sum over the aggregated groups of the day, so the
    input is scanned once; a window partition holds one day's groups."""
    total = F.sum(measure).over(Window.partitionBy(per))
    return counts.withColumn(share, pct(F.col(measure), total))


def nulls_last(cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


@dataclass(frozen=True)
class GoldReport:
    """A gold report: its group keys, percent column and row order."""
    name: str
    keys: list[str]
    share: str | None
    by_count: bool = True
    order_keys: list[str] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        cols = [DAY] + [KEY_NAMES[k] for k in self.keys] + [COUNT]
        return cols + ([self.share] if self.share else [])

    def order(self) -> list[Column]:
        """Row order within a day: count descending then keys, or the keys
        given in ``order_keys``; NULL last."""
        names = [KEY_NAMES[k] for k in (self.order_keys or self.keys)]
        head = [F.col(COUNT).desc()] if self.by_count else []
        return head + nulls_last(names)


GOLD_BY_TYPE = GoldReport("gold_by_type", ["brewery_type"], "tipo_por_regiao_%")
GOLD_BY_CITY = GoldReport("gold_by_city", ["country", "state", "city"], "tipo_por_cidade_%")
GOLD_BY_STATE = GoldReport("gold_by_state", ["country", "state"], "tipo_por_estado_%")
GOLD_BY_STATE_TYPE = GoldReport("gold_by_state_type", ["country", "state", "brewery_type"], None,
                                by_count=False, order_keys=["state", "country", "brewery_type"])
GOLD_BY_COUNTRY = GoldReport("gold_by_country", ["country"], "share_pct")

GOLD_REPORTS = [GOLD_BY_TYPE, GOLD_BY_CITY, GOLD_BY_STATE, GOLD_BY_STATE_TYPE]


def gold_report(sn: DataFrame, report: GoldReport, min_count: int = 0) -> DataFrame:
    """Count per day and key, keep groups above ``min_count``, add the share
    of the day's total when the report has one, and rename to the report's
    column names.  Unsorted: sort (or write sorted) at the edge."""
    counts = count_by(sn, report.keys)
    if report.share:
        counts = with_share(counts, report.share)
    counts = counts.where(F.col(COUNT) > min_count)
    return counts.withColumnsRenamed({k: KEY_NAMES[k] for k in report.keys}).select(*report.columns)


def sort_report(df: DataFrame, report: GoldReport) -> DataFrame:
    return df.orderBy(F.col(DAY), *report.order())


# -- all four reports from one scan ----------------------------------------

ONE_SCAN_KEYS = ["country", "state", "city", "brewery_type"]
ONE_SCAN_COLUMNS = ["report", DAY, *ONE_SCAN_KEYS, COUNT, "share_pct"]


def all_reports(sn: DataFrame, rows: Column | None = None) -> DataFrame:
    """The four gold reports from a single pass with grouping sets.  ``rows``
    is the aggregate that counts a group's rows, where ``sn`` holds counts
    already.  Each output row is tagged by ``grouping_id()`` -- never by NULL tests, since
    a NULL key is a real group -- and key columns a report does not use are
    NULL."""
    sets = [[DAY] + r.keys for r in GOLD_REPORTS]
    gid = F.grouping_id(DAY, *ONE_SCAN_KEYS)
    agg = (sn.groupingSets([[F.col(c) for c in s] for s in sets], F.col(DAY), *[F.col(k) for k in ONE_SCAN_KEYS])
           .agg((F.count(F.lit(1)) if rows is None else rows).alias(COUNT), gid.alias("_gid")))
    report = F.lit(None).cast("string")
    for r in GOLD_REPORTS:
        bits = sum(1 << (len(ONE_SCAN_KEYS) - 1 - i)
                   for i, k in enumerate(ONE_SCAN_KEYS) if k not in r.keys)
        report = F.when(F.col("_gid") == bits, F.lit(r.name)).otherwise(report)
    tagged = agg.withColumn("report", report)
    # The day's total is summed over each report's own groups by a window
    # on the aggregated rows, so the table is still scanned once; a window
    # partition holds one report's groups of one day, never raw rows.
    total = F.sum(COUNT).over(Window.partitionBy("report", DAY))
    share = F.when(F.col("report") != GOLD_BY_STATE_TYPE.name, pct(F.col(COUNT), total))
    return tagged.withColumn("share_pct", share).select(*ONE_SCAN_COLUMNS)


def report_from_all(all_df: DataFrame, report: GoldReport) -> DataFrame:
    """One report out of the combined result, with the report's columns."""
    out = all_df.where(F.col("report") == report.name).withColumnsRenamed(
        {k: KEY_NAMES[k] for k in report.keys})
    if report.share:
        out = out.withColumnRenamed("share_pct", report.share)
    return out.select(*report.columns)


# -- other per-day breakdowns ----------------------------------------------

def type_share_within_state(sn: DataFrame) -> DataFrame:
    counts = count_by(sn, ["country", "state", "brewery_type"])
    # Window over aggregated rows: one small partition per (day, state).
    state_total = F.sum(COUNT).over(Window.partitionBy(DAY, "country", "state"))
    return (counts.withColumn("pct_of_state", pct(F.col(COUNT), state_total))
            .select(DAY, F.col("country").alias("pais"), F.col("state").alias("estado"),
                    F.col("brewery_type").alias("tipo_cervejarias"), COUNT, "pct_of_state"))


def top_cities_per_state(sn: DataFrame, top: int = 3) -> DataFrame:
    counts = count_by(sn, ["country", "state", "city"])
    rank = F.rank().over(Window.partitionBy(DAY, "country", "state").orderBy(F.col(COUNT).desc()))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select(DAY, F.col("country").alias("pais"), F.col("state").alias("estado"),
                    F.col("city").alias("cidades"), COUNT, "rank"))


def closed_share_by_state(sn: DataFrame) -> DataFrame:
    from brewlake.functions.columns import unicode_trim
    closed = F.lower(unicode_trim(F.col("brewery_type"))) == "closed"
    return (sn.groupBy(DAY, "country", "state")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_if(closed).alias("closed"))
            .select(DAY, F.col("country").alias("pais"), F.col("state").alias("estado"),
                    "listings", "closed", pct(F.col("closed"), F.col("listings")).alias("closed_pct")))


def distinct_ids_by_state(sn: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Listings and distinct ids per day and (country, state); with
    ``approx`` the distinct count is a HyperLogLog++ estimate."""
    ids = (F.approx_count_distinct("id", rsd).cast("double").alias("approx_breweries") if approx
           else F.count_distinct("id").alias("breweries"))
    return (sn.groupBy(DAY, "country", "state").agg(F.count(F.lit(1)).alias("listings"), ids)
            .withColumnsRenamed({"country": "pais", "state": "estado"}))


def city_size_quantiles(sn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and country: cities, and approximate median and 90th
    percentile of listings per (state, city).  Rank error <= n/accuracy."""
    counts = count_by(sn, ["country", "state", "city"])
    q = F.percentile_approx(COUNT, [0.5, 0.9], accuracy)
    return (counts.groupBy(DAY, "country").agg(F.count(F.lit(1)).alias("cities"), q.alias("_q"))
            .select(DAY, F.col("country").alias("pais"), "cities",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")))


def heavy_places(sn: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Places (country, state, city) holding at least ``min_share`` percent
    of all rows over all dates.  The per-place counts are combined map-side,
    so the shuffle carries one row per place per task, and the grand total
    is a single number fetched by one small aggregate; the shares are exact."""
    counts = sn.groupBy("country", "state", "city").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.withColumn("est_share", pct(F.col("_n"), F.lit(total)))
            .where(F.col("est_share") >= min_share)
            .select(F.col("country").alias("pais"), F.col("state").alias("estado"),
                    F.col("city").alias("cidades"), "est_share"))


def city_name_collisions(sn: DataFrame) -> DataFrame:
    return (sn.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count_distinct(F.struct("country", "state")).alias("places"),
                 F.count(F.lit(1)).alias("listings"))
            .where(F.col("places") >= 2))


def addresses_by_name(sn: DataFrame) -> DataFrame:
    """Per day and name: rows, and the distinct addresses in order, NULL
    first.  Repeated addresses are counted first, so a common name moves one
    row per address."""
    place = ["country", "state", "city", "address_1"]
    return (count_by(sn, ["name", *place]).groupBy(DAY, "name")
            .agg(F.sum(COUNT).alias(COUNT), F.sort_array(F.collect_list(F.struct(*place))).alias("addresses")))


# -- trends over consecutive snapshots -------------------------------------

def day_index(days: DataFrame, day: str = DAY) -> DataFrame:
    """Distinct days numbered 0..n-1 in order, with n.  One row per day, so
    the single-partition window is bounded by the calendar."""
    w = Window.orderBy(day)
    return (days.select(day).distinct()
            .withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())))


def trend(counts: DataFrame, keys: list[str], days: DataFrame) -> DataFrame:
    """Dense series: one row per day of ``days`` and key seen on any day,
    count 0 where absent, and ``delta`` from the previous day (NULL on the
    first).  Absent days are generated per key from the gaps between the
    days it is present (``sequence``), never from a cross product."""
    idx = F.broadcast(day_index(days))
    present = counts.join(idx, DAY).select(*keys, "_i", "_n", COUNT)
    wk = Window.partitionBy(*keys).orderBy("_i")
    nxt = F.lead("_i").over(wk)
    prv = F.lag("_i").over(wk)
    after = F.when(F.coalesce(nxt, F.col("_n")) - F.col("_i") > 1,
                   F.sequence(F.col("_i") + 1, F.coalesce(nxt, F.col("_n")) - 1))
    before = F.when(prv.isNull() & (F.col("_i") > 0), F.sequence(F.lit(0), F.col("_i") - 1))
    gaps = F.concat(F.coalesce(before, F.array().cast("array<int>")),
                    F.coalesce(after, F.array().cast("array<int>")))
    with_gaps = present.withColumn("_gaps", gaps)
    absent = (with_gaps.select(*keys, F.explode("_gaps").alias("_i"))
              .withColumn(COUNT, F.lit(0).cast("long")))
    dense = present.select(*keys, "_i", COUNT).unionByName(absent)
    delta = F.col(COUNT) - F.lag(COUNT).over(Window.partitionBy(*keys).orderBy("_i"))
    return (dense.withColumn("delta", delta)
            .join(idx.select(DAY, "_i"), "_i")
            .select(DAY, *keys, COUNT, "delta"))


def type_trend(sn: DataFrame) -> DataFrame:
    counts = count_by(sn, ["brewery_type"])
    return trend(counts, ["brewery_type"], sn.select(DAY)).withColumnRenamed(
        "brewery_type", "tipo_cervejarias")


def state_trend(sn: DataFrame) -> DataFrame:
    counts = count_by(sn, ["country", "state"])
    return trend(counts, ["country", "state"], sn.select(DAY)).withColumnsRenamed(
        {"country": "pais", "state": "estado"})
