"""Holding back half-empty days.

A snapshot can be well-formed and still lack half its rows.  Bronze keeps a day
for good once it is written, so its size is judged first, by the days accepted
before it: the limit follows their median and how far they scatter around it,
which a few odd days do not move.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StructField, StructType

from brewlake.operators.reports import DAY
from brewlake.plans.refresh import raw_bronze_table
from brewlake.sources.snapshots import DatedTable

#: Days that a new one is judged by, and how many are needed to judge at all.
LATEST_DAYS, LEAST_DAYS = 14, 3
#: A day may have fewer rows than is typical by this share, or by this many
#: times the usual scatter if that is more.
TOLERATED_SHARE, TOLERATED_SCATTER = 1 / 8, 5

JUDGEMENT = StructType([StructField(DAY, DateType()), StructField("rows", LongType()), StructField("typical", DoubleType()),
                        StructField("lower_limit", DoubleType()), StructField("accepted", BooleanType())])


def judge(rows: int, earlier: list[int]) -> tuple[float | None, float | None, bool]:
    """(typical, lower_limit, accepted) for a day of so many rows, given the
    rows of the accepted days before it in order."""
    latest = earlier[-LATEST_DAYS:]
    if len(latest) < LEAST_DAYS:
        return None, None, True
    typical = float(median(latest))
    scatter = median(abs(n - typical) for n in latest)
    limit = typical - max(TOLERATED_SHARE * typical, TOLERATED_SCATTER * scatter)
    return typical, limit, rows >= limit


def held_table(spark: SparkSession, root: str) -> DatedTable:
    """The rows of days that were held back, as they arrived last."""
    return DatedTable(spark, f"{root}/held", "ingest_date", mode="replace")


def judgements(spark: SparkSession, root: str) -> DataFrame:
    """The latest judgement of every day."""
    return DatedTable(spark, f"{root}/judgements", DAY, mode="replace").read(JUDGEMENT)


def deliver(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Judge the days of ``bronze`` in order, write the accepted ones to bronze
    under ``root``, and keep the others apart in ``held``.

    An accepted day is final: when it is delivered again, it is neither judged
    nor written.  A held day is judged anew with every delivery, so a full one
    takes its place.  Returns the latest judgement of every day."""
    table = raw_bronze_table(spark, f"{root}/bronze")
    final = set(table.committed())
    # One row per day, however many rows the days have.
    sizes = sorted((r[0], r[1]) for r in bronze.groupBy("ingest_date").count().collect() if str(r[0]) not in final)
    # Judgements are stored before the rows, so only days that got there count.
    kept = {r[DAY]: r["rows"] for r in judgements(spark, root).collect() if str(r[DAY]) in final}
    judged = []
    for day, rows in sizes:
        typical, limit, accepted = judge(rows, [kept[d] for d in sorted(kept) if d < day])
        judged.append((day, rows, typical, limit, accepted))
        if accepted:
            kept[day] = rows
    DatedTable(spark, f"{root}/judgements", DAY, mode="replace").write(spark.createDataFrame(judged, JUDGEMENT), units=[j[0] for j in judged])
    for accepted, to in ((True, table), (False, held_table(spark, root))):
        days = [j[0] for j in judged if j[4] == accepted]
        if days:
            to.write(bronze.where(F.col("ingest_date").isin(days)), units=days)
    return judgements(spark, root)
