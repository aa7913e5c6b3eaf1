"""From raw API page responses to dated bronze snapshots, and the reports
that explain each fetch attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType,
                               StructField, StructType)

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.operators.ingest import (attempt_status, chosen_pages, missing_keys,
                                       page_facts, winners)
from brewlake.session import materialize, run_folder
from brewlake.sources import pages as P
from brewlake.sources.snapshots import DatedTable
from brewlake.sources.tables import api_pages, fetch_runs

BRONZE_INGEST_COLUMNS = (["endpoint", "run_date", "fetch_id", "page_no", "item_no"]
                         + P.RECORD_FIELDS)

BRONZE_INGEST_SCHEMA = StructType(
    [StructField("endpoint", StringType()), StructField("run_date", DateType()),
     StructField("fetch_id", LongType()), StructField("page_no", IntegerType()),
     StructField("item_no", IntegerType())]
    + [StructField(f, StringType()) for f in P.RECORD_FIELDS])

# JSON Lines options that keep every field, NULLs included.
RAW_JSON_OPTIONS = {"ignoreNullFields": "false",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                    "mode": "FAILFAST"}


def ingest_facts(pages: DataFrame) -> DataFrame:
    """Per-page facts, materialised once: every later decision reads these
    instead of parsing bodies again."""
    return materialize(page_facts(pages))


def winning_pages(pages: DataFrame, runs: DataFrame, facts: DataFrame | None = None,
                  win: DataFrame | None = None) -> DataFrame:
    """The chosen pages of each winning attempt, parsed."""
    facts = ingest_facts(pages) if facts is None else facts
    chosen = chosen_pages(facts)
    win = winners(attempt_status(runs, chosen)) if win is None else win
    win_pages = materialize(chosen.join(win.select("fetch_id", "endpoint"), "fetch_id")
                            .select("page_id", "endpoint"))
    return P.parse_pages(pages.select("page_id", "fetch_id", "run_date", "page_no", "body").join(win_pages, "page_id"))


def ingest_records(pages: DataFrame, runs: DataFrame, facts: DataFrame | None = None,
                   win: DataFrame | None = None) -> DataFrame:
    """Bronze rows from pages: one per array element of each winning
    attempt's chosen pages, repeated records kept."""
    return P.records(winning_pages(pages, runs, facts, win),
                     ["endpoint", "run_date", "fetch_id", "page_no"]).select(*BRONZE_INGEST_COLUMNS)


def bronze_table(spark: SparkSession, root: str, mode: str = "once") -> DatedTable:
    """Raw bronze as JSON Lines, one snapshot per endpoint and run date,
    written once unless ``mode`` is 'replace'."""
    return DatedTable(spark, root, "snapshot", fmt="json", mode=mode,
                      options=RAW_JSON_OPTIONS)


def snapshot_key() -> F.Column:
    """Unit of a bronze snapshot: the run date and a digest of the endpoint."""
    return F.concat_ws("_", F.col("run_date").cast("string"),
                       F.substring(F.sha2(F.col("endpoint"), 256), 1, 16))


def read_bronze(spark: SparkSession, root: str, run_dates: list | None = None) -> DataFrame:
    """The published bronze rows, of ``run_dates`` only if given; files of
    other dates are then not read."""
    table = bronze_table(spark, root, "replace")
    schema = StructType(BRONZE_INGEST_SCHEMA.fields + [StructField("snapshot", StringType())])
    wanted = None
    if run_dates is not None:
        days = {str(d) for d in run_dates}
        wanted = [key for key in table.committed() if key.split("_")[0] in days]
    return table.read(schema, wanted).select(*BRONZE_INGEST_COLUMNS)


def write_bronze(spark: SparkSession, records: DataFrame, root: str,
                 snapshots: DataFrame | None = None, run_dates: list | None = None) -> DataFrame:
    """Publish each endpoint's snapshot once per run date; an earlier
    completed snapshot is kept.  ``snapshots`` (endpoint, run_date of the
    winners) names the snapshots without another pass over the records.
    Returns the published bronze rows, of ``run_dates`` only if given; files
    of other dates are then not read."""
    table = bronze_table(spark, root)
    units = None
    if snapshots is not None:
        units = [r[0] for r in snapshots.select(snapshot_key()).distinct().collect()]
    table.write(records.withColumn("snapshot", snapshot_key()), units=units)
    return read_bronze(spark, root, run_dates)


def bronze_ingest_pages(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate pages, pick the first usable attempt per endpoint and run
    date, and publish its records as the dated bronze snapshot."""
    root = out_root or run_folder(spark, "bronze_ingest")
    pages, runs = api_pages(spark, data_dir), fetch_runs(spark, data_dir)
    facts = ingest_facts(pages)
    win = materialize(winners(attempt_status(runs, chosen_pages(facts))))
    return write_bronze(spark, ingest_records(pages, runs, facts, win), f"{root}/bronze", win)


def page_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Verdict and record count of every response; responses other than
    'ok' and 'empty' are written to a quarantine folder with their verdict.

    Bodies are parsed once into a small verdict table; the quarantine write
    joins the (few) bad page ids back to the raw responses."""
    verdicts = materialize(
        P.classify_pages(api_pages(spark, data_dir, ["page_id", "fetch_id", "run_date",
                                                     "page_no", "http_status", "body"]))
        .select("page_id", "fetch_id", "run_date", "page_no", "verdict", "records"))
    bad = materialize(verdicts.where(~F.col("verdict").isin(*P.GOOD_VERDICTS))
                      .select("page_id", "verdict"))
    root = out_root or run_folder(spark, "page_validation")
    (api_pages(spark, data_dir).join(bad, "page_id")
     .write.partitionBy("verdict").parquet(f"{root}/quarantine"))
    return verdicts


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every 'ok' page in any attempt, all fields as text."""
    parsed = P.parse_pages(api_pages(spark, data_dir, ["page_id", "http_status", "body"]))
    return P.records(parsed, ["page_id"], P.ok_items())


def required_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch attempt, the source keys that occur in none of its 'ok'
    pages' records (a key holding only nulls counts as present)."""
    facts = page_facts(api_pages(spark, data_dir))
    ok = F.col("verdict") == "ok"
    # Conditional aggregates instead of a filter, so the parse is not
    # repeated under a pushed-down predicate.
    per = facts.groupBy("fetch_id").agg(
        F.sum(F.when(ok, F.col("records"))).cast("long").alias("records"),
        *[F.bool_or(F.when(ok, F.col(f"keys.{k}"))).alias(f"_has_{k}") for k in SOURCE_FIELDS])
    runs = fetch_runs(spark, data_dir, ["fetch_id"])
    out = (runs.join(per, "fetch_id", "left")
           .withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
           .withColumn("missing_keys", missing_keys()))
    return out.select("fetch_id", "records", "missing_keys",
                      ((F.size("missing_keys") == 0) & (F.col("records") > 0)).alias("passed"))


def assert_required_keys(checks: DataFrame) -> None:
    """Gate: raise naming every key that some failing attempt misses."""
    bad = checks.where(~F.col("passed")).agg(
        F.count(F.lit(1)).alias("attempts"), F.min("fetch_id").alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("missing_keys")))).alias("missing")).first()
    if bad.attempts:
        raise ValueError(f"required keys check failed for {bad.attempts} attempts, first fetch {bad.first}: "
                         f"missing={bad.missing}")


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, key name and JSON type: how many records of 'ok' pages
    hold that key with that type.  New keys and type switches show up as
    new rows."""
    parsed = P.parse_pages(api_pages(spark, data_dir, ["run_date", "http_status", "body"]))
    items = parsed.select("run_date", F.explode(P.ok_items()).alias("item"))
    fields = items.select("run_date", F.explode(F.expr("variant_get(item, '$', 'map<string,variant>')"))
                          .alias("key_name", "value"))
    return (fields.groupBy("run_date", "key_name", P.json_type(F.col("value")).alias("json_type"))
            .agg(F.count("*").alias("records")))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fetch attempt: responses, good pages, records, whether it
    was truly complete, and its duration, next to its logged outcome."""
    facts = ingest_facts(api_pages(spark, data_dir))
    runs = fetch_runs(spark, data_dir)
    status = attempt_status(runs, chosen_pages(facts))
    responses = facts.groupBy("fetch_id").agg(F.count("*").alias("responses"))
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / 1e6
    return (status.join(responses, "fetch_id", "left")
            .select("fetch_id", "endpoint", "run_date", "attempt", "outcome",
                    F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
                    "good_pages", "records", "complete",
                    duration.alias("duration_seconds")))


def _attempt_decisions(spark: SparkSession, data_dir: str):
    facts = ingest_facts(api_pages(spark, data_dir))
    runs = fetch_runs(spark, data_dir)
    status = attempt_status(runs, chosen_pages(facts))
    return status, winners(status)


def ingest_restart_after_failure(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Per endpoint and run date: the attempt whose data is bronze (NULL when
    none is usable), its record count and the attempts made.  The logged
    outcome is ignored, only the pages decide; and a snapshot that an earlier
    run has published under ``out_root`` stays."""
    root = out_root or run_folder(spark, "ingest_restart")
    kept = (bronze_ingest_pages(spark, data_dir, root).groupBy("endpoint", "run_date")
            .agg(F.min("fetch_id").alias("fetch_id"), F.count(F.lit(1)).alias("records")))
    runs = fetch_runs(spark, data_dir)
    pairs = runs.groupBy("endpoint", "run_date").agg(F.count("*").alias("attempts"))
    return (pairs.join(kept, ["endpoint", "run_date"], "left").join(runs.select("fetch_id", "attempt"), "fetch_id", "left")
            .select("endpoint", "run_date", "fetch_id", "attempt",
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    "attempts"))


def endpoint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: run dates, attempts, unusable attempts, retries, run
    dates left without a snapshot, and attempts logged 'success' yet unusable."""
    status, win = _attempt_decisions(spark, data_dir)
    per = status.groupBy("endpoint").agg(
        F.count_distinct("run_date").alias("run_dates"),
        F.count("*").alias("attempts"),
        F.count_if(~F.col("usable")).alias("unusable_attempts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if((F.col("outcome") == "success") & ~F.col("usable")).alias("logged_success_unusable"))
    won = win.groupBy("endpoint").agg(F.count_distinct("run_date").alias("won_dates"))
    return (per.join(won, "endpoint", "left")
            .select("endpoint", "run_dates", "attempts", "unusable_attempts", "retries",
                    (F.col("run_dates") - F.coalesce("won_dates", F.lit(0))).cast("long")
                    .alias("missing_dates"),
                    "logged_success_unusable"))


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids served more than once within one fetch attempt (the
    listing shifted while paging), with the pages that hold them."""
    pages = api_pages(spark, data_dir)
    facts = ingest_facts(pages)
    chosen = materialize(chosen_pages(facts).where(F.col("verdict") == "ok").select("page_id"))
    bodies = pages.select("page_id", "fetch_id", "page_no", "body").join(chosen, "page_id")
    ids = (P.parse_pages(bodies)
           .select("fetch_id", "page_no",
                   F.explode(F.expr("transform(items, e -> variant_get(e, '$.id', 'string'))"))
                   .alias("id"))
           .where(F.col("id").isNotNull()))
    return (ids.groupBy("fetch_id", "id")
            .agg(F.count("*").alias("occurrences"),
                 F.array_sort(F.collect_set("page_no")).alias("pages"))
            .where(F.col("occurrences") > 1))
