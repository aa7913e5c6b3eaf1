"""Change tracking across daily snapshots.

An id's *content* on a day is the 16 source fields of its row with the
latest ``landed_at``; among tied rows that differ, the greatest content
comparing the fields in source order as text, NULL lowest.  That is exactly
``max(struct(landed_at, content))``, a combinable aggregate, so a hot id is
reduced map-side before any shuffle.

"Previous snapshot" means the previous ingest date present in the table.
Days are numbered by a small one-row-per-day table that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewlake.functions.columns import SOURCE_FIELDS, blank_as_null, content, latest_row_key
from brewlake.operators.reports import DAY, day_index

NON_ID_FIELDS = [f for f in SOURCE_FIELDS if f != "id"]


def dedup_by_id(sn: DataFrame) -> DataFrame:
    """One row per day and id: its chosen row (16 fields and landed_at)."""
    best = (sn.groupBy(DAY, "id").agg(F.max(latest_row_key()).alias("_r"))
            .select(DAY, F.col("_r.landed_at").alias("landed_at"), F.col("_r.c").alias("_c")))
    return best.select(DAY, *[F.col(f"_c.{f}").alias(f) for f in SOURCE_FIELDS], "landed_at")


def neighbours(days: DataFrame) -> DataFrame:
    """Per day: the previous and the next day present (NULL at the ends)."""
    w = Window.orderBy(DAY)
    return (days.select(DAY).distinct()
            .withColumn("_prev", F.lag(DAY).over(w))
            .withColumn("_next", F.lead(DAY).over(w)))


def stack_with_previous(rows: DataFrame, days: DataFrame, cols: list[str]) -> DataFrame:
    """Each row once for its own day (side 'n', when that day has a
    previous day) and once for the next day (side 'o', when there is one),
    keyed by the compared day ``_d``.  Comparing a day with the previous one
    then needs one aggregation per key instead of a self-join, so the
    table is scanned once."""
    nb = F.broadcast(neighbours(days))
    tagged = rows.join(nb, DAY)
    sides = F.array(
        F.when(F.col("_prev").isNotNull(), F.struct(F.col(DAY).alias("_d"), F.lit("n").alias("_side"))),
        F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("_d"), F.lit("o").alias("_side"))))
    return (tagged.select(*cols, F.explode(sides).alias("_s")).where(F.col("_s").isNotNull())
            .select("_s._d", "_s._side", *cols))


def content_set_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Compare, per ``keys`` + id, the set of distinct contents on two sides
    (both with columns keys + ['id', '_content'])."""
    stacked = (old.select(*keys, "id", "_content").withColumn("_side", F.lit("o"))
               .unionByName(new.select(*keys, "id", "_content").withColumn("_side", F.lit("n"))))
    return compare_stacked(stacked, keys)


def compare_stacked(stacked: DataFrame, keys: list[str]) -> DataFrame:
    """Sets of distinct contents per keys + id, from rows tagged with a
    ``_side`` ('o' old, 'n' new): two aggregations, no collected sets, and
    repeated rows collapse map-side.  Returns keys + ['id', 'change'] with
    change in 'added', 'removed', 'changed', 'same'."""
    per_content = stacked.groupBy(*keys, "id", "_content").agg(
        F.bool_or(F.col("_side") == "o").alias("_o"), F.bool_or(F.col("_side") == "n").alias("_n"))
    per = per_content.groupBy(*keys, "id").agg(
        F.bool_or("_o").alias("_has_o"), F.bool_or("_n").alias("_has_n"),
        F.bool_and(F.col("_o") & F.col("_n")).alias("_all"))
    change = (F.when(~F.col("_has_o"), "added").when(~F.col("_has_n"), "removed")
              .when(~F.col("_all"), "changed").otherwise("same"))
    return per.select(*keys, "id", change.alias("change"))


def content_digest() -> Column:
    """128 bits that stand for a row's 16 source fields.  The hash skips NULLs,
    so the places of NULLs are hashed too."""
    nulls = F.concat(*[F.when(F.col(f).isNull(), "1").otherwise("0") for f in SOURCE_FIELDS])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *SOURCE_FIELDS).alias(f"h{seed}") for seed in (1, 2)])


def snapshot_diff(sn: DataFrame) -> DataFrame:
    """Ids added, removed or changed (set of distinct contents differs)
    between each day and the previous day present.  Contents are compared by
    digest, so wide rows never leave the task that reads them."""
    rows = sn.select(DAY, "id", content_digest().alias("_content"))
    out = compare_stacked(stack_with_previous(rows, sn.select(DAY), ["id", "_content"]), ["_d"])
    return (out.where(F.col("change") != "same")
            .select(F.col("_d").alias(DAY), "id", "change"))


def openings_closings(sn: DataFrame) -> DataFrame:
    """Per day and (country, state): ids that appeared (placed by their
    content on the day) or disappeared (placed by their content on the
    previous day) compared with the previous day present."""
    best = dedup_by_id(sn).select(DAY, "id", blank_as_null("country").alias("country"),
                                  blank_as_null("state").alias("state"))
    stacked = stack_with_previous(best, sn.select(DAY), ["id", "country", "state"])
    place = F.struct("country", "state")
    per = stacked.groupBy("_d", "id").agg(
        F.max(F.when(F.col("_side") == "n", place)).alias("_n"),
        F.max(F.when(F.col("_side") == "o", place)).alias("_o"))
    kind = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed"))
    placed = (per.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
              .withColumn("_p", F.when(F.col("_kind") == "added", F.col("_n")).otherwise(F.col("_o"))))
    return (placed.groupBy("_d", F.col("_p.country").alias("pais"), F.col("_p.state").alias("estado"))
            .agg(F.count_if(F.col("_kind") == "added").alias("added"),
                 F.count_if(F.col("_kind") == "removed").alias("removed"))
            .select(F.col("_d").alias(DAY), "pais", "estado", "added", "removed"))


def changed_attributes(sn: DataFrame) -> DataFrame:
    """Per day and non-id field: ids present on the day and the previous day
    whose chosen value differs (NULL vs value is a change)."""
    best = dedup_by_id(sn).select(DAY, "id", F.struct(*NON_ID_FIELDS).alias("_n"))
    before = Window.partitionBy("id").orderBy(DAY)
    per = (best.join(F.broadcast(neighbours(sn.select(DAY))), DAY)
           .select(F.col(DAY).alias("_d"), "_n", "_prev", F.lag("_n").over(before).alias("_o"), F.lag(DAY).over(before).alias("_seen"))
           .where(F.col("_seen") == F.col("_prev")))
    sums = per.groupBy("_d").agg(*[
        F.count_if(~F.col(f"_n.{f}").eqNullSafe(F.col(f"_o.{f}"))).alias(f) for f in NON_ID_FIELDS])
    stacked_sums = sums.select("_d", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("changed_ids")) for f in NON_ID_FIELDS
    ])).alias("_s"))
    return (stacked_sums.select(F.col("_d").alias(DAY), "_s.field", "_s.changed_ids")
            .where(F.col("changed_ids") > 0))


def duplicate_records(sn: DataFrame) -> DataFrame:
    """Ids listed more than once on a day: rows and distinct contents."""
    return (sn.groupBy(DAY, "id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(content()).alias("distinct_contents"))
            .where(F.col("rows") > 1))


# -- current table and versioned history -----------------------------------

CURRENT_COLUMNS = SOURCE_FIELDS + ["first_seen", "last_seen", "is_current"]


def _one_row_per_id(rows: DataFrame, last: str, landed: str, first: str) -> DataFrame:
    """Earliest first day, and the content with the latest last day, then the
    latest landing, then the greatest content."""
    newest = F.max(F.struct(F.col(last).alias("last_seen"), F.col(landed).alias("_landed_at"), content(NON_ID_FIELDS).alias("c")))
    return (rows.groupBy("id").agg(F.min(first).alias("first_seen"), newest.alias("_r"))
            .select("id", *[F.col(f"_r.c.{f}").alias(f) for f in NON_ID_FIELDS],
                    "first_seen", "_r.last_seen", "_r._landed_at"))


def current_rows(sn: DataFrame) -> DataFrame:
    """Per id: first_seen, last_seen and the content on last_seen, computed
    from snapshot rows in one aggregation, so wide rows move once.  The same
    reduction merges a stored current table with new snapshots, so merging in
    any order, or twice, agrees."""
    return _one_row_per_id(sn, DAY, "landed_at", DAY)


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert: a stored current table and new rows from ``current_rows``
    (both with ``_landed_at``) reduced per id."""
    if current is None:
        return updates
    return _one_row_per_id(current.select(*updates.columns).unionByName(updates), "last_seen", "_landed_at", "first_seen")


def latest_day(sn: DataFrame, current: DataFrame | None):
    """The latest day of snapshot rows and a stored current table.  It is read
    from the dates alone, so the merge need not run for it."""
    days = sn.select(DAY)
    if current is not None:
        days = days.union(current.select("last_seen"))
    return days.agg(F.max(DAY)).first()[0]


def flag_current(merged: DataFrame, latest_day) -> DataFrame:
    """``is_current``: the id was seen on the table's latest ingest date;
    ids not seen on it are flagged gone."""
    return merged.withColumn("is_current", F.col("last_seen") == F.lit(latest_day))


def history_scd2(sn: DataFrame) -> DataFrame:
    """Versions per id: maximal runs of consecutive table days (none
    skipped) with equal content.  Gaps-and-islands over at most one row per
    id and day."""
    best = dedup_by_id(sn).select(DAY, "id", content().alias("_content"))
    idx = F.broadcast(day_index(sn.select(DAY)))
    rows = best.join(idx.select(DAY, "_i"), DAY)
    w = Window.partitionBy("id").orderBy("_i")
    starts = ((F.lag("_i").over(w).isNull())
              | (F.lag("_i").over(w) != F.col("_i") - 1)
              | ~F.lag("_content").over(w).eqNullSafe(F.col("_content")))
    flagged = rows.withColumn("_start", starts.cast("int"))
    versioned = flagged.withColumn("_v", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per = versioned.groupBy("id", "_v").agg(
        F.min(DAY).alias("valid_from"), F.max(DAY).alias("valid_to"),
        F.first("_content").alias("_content"))
    latest = F.max("_v").over(Window.partitionBy("id"))
    return per.select("id", "valid_from", "valid_to", (F.col("_v") == latest).alias("is_latest"),
                      *[F.col(f"_content.{f}").alias(f) for f in SOURCE_FIELDS if f != "id"])
