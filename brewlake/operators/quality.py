"""Data-quality profiles of bronze snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import (SOURCE_FIELDS, day_close_micros, epoch_micros, pct,
                                        unicode_trim)
from brewlake.operators.reports import DAY


def _stack(df: DataFrame, keys: list[str], structs: list[Column], alias: str = "_s") -> DataFrame:
    """Turn a wide aggregate row into one row per struct (an unpivot)."""
    return df.select(*keys, F.explode(F.array(*structs)).alias(alias))


def late_rows(bronze: DataFrame) -> DataFrame:
    """Per ingest date: rows, rows landed at or after the midnight UTC that
    closes the day, and the largest delay past that close in hours."""
    delay = epoch_micros(F.col("landed_at")) - day_close_micros(F.col("ingest_date"))
    late = delay >= 0
    return (bronze.groupBy(F.col("ingest_date").alias(DAY))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, delay)).alias("_max"))
            .select(DAY, "rows", "late_rows", (F.col("_max") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def null_profile(bronze: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Per ingest date and field: rows, NULLs, blanks (empty after trimming
    Unicode white space) and padded values (differ from their trimmed form).
    One pass: 3 counters per field, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        v = F.col(f)
        t = unicode_trim(v)
        aggs += [F.count_if(v.isNull()).alias(f"{f}__n"),
                 F.count_if(v.isNotNull() & (t == "")).alias(f"{f}__b"),
                 F.count_if(v.isNotNull() & (t != v)).alias(f"{f}__p")]
    wide = bronze.groupBy(F.col("ingest_date").alias(DAY)).agg(*aggs)
    structs = [F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").alias("nulls"),
                        F.col(f"{f}__b").alias("blanks"), F.col(f"{f}__p").alias("padded"))
               for f in fields]
    return (_stack(wide, [DAY, "rows"], structs)
            .select(DAY, "_s.field", "rows", "_s.nulls", "_s.blanks", "_s.padded"))


def state_province_mismatch(bronze: DataFrame) -> DataFrame:
    """Rows whose state_province differs from state (exact, NULL vs value
    differs, NULL vs NULL equal), counted per (country, state, state_province)."""
    differs = ~F.col("state_province").eqNullSafe(F.col("state"))
    return (bronze.where(differs)
            .groupBy(F.col("ingest_date").alias(DAY), "country", "state", "state_province")
            .agg(F.count(F.lit(1)).alias("rows")))


# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def coordinate_reason(lon: Column = None, lat: Column = None) -> Column:
    """First reason that applies: missing, unparsable, out_of_range, zero,
    else valid."""
    lon = F.col("longitude") if lon is None else lon
    lat = F.col("latitude") if lat is None else lat
    tlon, tlat = unicode_trim(lon), unicode_trim(lat)
    missing = lon.isNull() | lat.isNull() | (tlon == "") | (tlat == "")
    unparsable = ~tlon.rlike(PLAIN_DECIMAL) | ~tlat.rlike(PLAIN_DECIMAL)
    dlon = tlon.try_cast("decimal(38,18)")
    dlat = tlat.try_cast("decimal(38,18)")
    # Values too long for the decimal are far outside any range.
    out = (dlon.isNull() | dlat.isNull() | (F.abs(dlat) > 90) | (F.abs(dlon) > 180))
    zero = (dlon == 0) & (dlat == 0)
    return (F.when(missing, "missing").when(unparsable, "unparsable")
            .when(out, "out_of_range").when(zero, "zero").otherwise("valid"))


def coordinates(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their coordinate ``reason``."""
    return bronze.withColumn("reason", coordinate_reason())


def coordinate_counts(checked: DataFrame) -> DataFrame:
    return (checked.groupBy(F.col("ingest_date").alias(DAY), "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def column_dependencies(df: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """How far each field follows from each other one: ``exceptions`` is the
    least number of rows to leave out so that equal values of ``determinant``
    always have equal values of ``dependent``, and ``follows_pct`` the share of
    rows that remain.  NULL is a value like any other.  No rows, no result.

    Most rows repeat from day to day, so equal rows are counted first.  Then a
    pair of fields has one count per pair of values, which serves both ways."""
    contents = df.groupBy(*fields).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("value_a"), F.col(b).alias("value_b"))
             for i, a in enumerate(fields) for b in fields[i + 1:]]
    cells = contents.select("n", F.inline(F.array(*pairs))).groupBy("a", "b", "value_a", "value_b").agg(F.sum("n").alias("n"))
    way = lambda a, b: F.struct(F.col(a).alias("determinant"), F.col(b).alias("dependent"), F.col(f"value_{a}").alias("value"))
    values = (cells.select("n", F.inline(F.array(way("a", "b"), way("b", "a")))).groupBy("determinant", "dependent", "value")
              .agg(F.sum("n").alias("n"), F.max("n").alias("follow")))
    return (values.groupBy("determinant", "dependent").agg((F.sum("n") - F.sum("follow")).alias("exceptions"), pct(F.sum("follow"), F.sum("n")).alias("follows_pct")))
