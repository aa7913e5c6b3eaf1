"""How many different breweries a country listed over any range of days.

Daily counts can't be added up, since most breweries return every day.  Sketches
can: each day keeps one small HyperLogLog sketch per country, and merging the
sketches of several days estimates the distinct ids of all of them.  Merging
does not mind days that are counted twice, so blocks of 1, 2, 4, ... days are
merged once, and any range is covered by two blocks that may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from brewlake.operators.reports import DAY, day_index, snapshots
from brewlake.session import materialize, run_folder
from brewlake.sources.snapshots import DatedTable
from brewlake.sources.tables import bronze_records

#: Registers of a sketch as a power of two.  The standard error is 1.04 / sqrt
#: of their number, 0.8%, so an error of 5% is six times that.
SKETCH_BITS = 14

SUMMARY = StructType([StructField(DAY, DateType()), StructField("country", StringType()), StructField("ids", BinaryType())])


def summaries_table(spark: SparkSession, root: str) -> DatedTable:
    """A sketch of the ids that each country listed on a day."""
    return DatedTable(spark, f"{root}/distinct_ids", DAY, mode="replace")


def summarise_days(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Store the summary of every day of ``bronze``, in place of an earlier one
    of the same day.  Returns all stored summaries."""
    table = summaries_table(spark, root)
    # A sketch passes over empty texts, so every id gets a letter in front.
    table.write(snapshots(bronze.select("ingest_date", "country", "id")).groupBy(DAY, "country")
                .agg(F.hll_sketch_agg(F.concat(F.lit("#"), "id"), SKETCH_BITS).alias("ids")))
    return table.read(SUMMARY)


def every_range(days: DataFrame) -> DataFrame:
    """(first_day, last_day) for each pair of the given days."""
    all_days = F.array_sort(F.collect_set(DAY))
    return (days.agg(all_days.alias("days")).select("days", F.posexplode("days").alias("at", "first_day"))
            .select("first_day", F.explode(F.slice("days", F.col("at") + 1, F.size("days"))).alias("last_day")))


def distinct_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(first_day, last_day, pais, approx_breweries) for every given range and
    each country that it has, from the days' summaries alone.  The first and
    last day of a range are days with a summary."""
    days = materialize(day_index(summaries).select(DAY, F.col("_i").alias("at"), "_n"))
    level = materialize(summaries.join(days, DAY).select(F.lit(0).alias("level"), "at", "country", "ids"))
    blocks, number = level, days.count()
    for size in (1 << i for i in range(max(number - 1, 0).bit_length())):
        # A block of twice the size starts where one of its halves does.
        halves = level.unionByName(level.where(F.col("at") >= size).withColumn("at", F.col("at") - size))
        level = materialize(halves.groupBy((F.col("level") + 1).alias("level"), "at", "country").agg(F.hll_union_agg("ids").alias("ids")))
        blocks = blocks.unionByName(level)
    first, last = (days.select(F.col(DAY).alias(f"{end}_day"), F.col("at").alias(end)) for end in ("first", "last"))
    # The longest block that fits in a range, from its start and up to its end.
    covered = (ranges.join(first, "first_day").join(last, "last_day")
               .withColumn("level", F.floor(F.log2(F.col("last") - F.col("first") + 1)).cast("int"))
               .select("first_day", "last_day", "level", F.explode(F.expr("array_distinct(array(first, last + 1 - shiftleft(1, level)))")).alias("at")))
    return (covered.join(blocks, ["level", "at"]).groupBy("first_day", "last_day", F.col("country").alias("pais"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("approx_breweries")))


def distinct_breweries_any_range(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The estimate for every range of days and country."""
    root = out_root or run_folder(spark, "distinct_any_range")
    summaries = summarise_days(spark, bronze_records(spark, data_dir, ["id", "country", "ingest_date"]), root)
    return distinct_in_ranges(summaries, every_range(summaries))
