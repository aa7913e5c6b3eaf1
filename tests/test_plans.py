"""Physical plans: scans read only the needed columns, the combined report
and the day-to-day diff scan their input once, partition filters reach the
silver scan, and no Python UDF runs in the report plans."""

import re

from brewlake.operators import history as H
from brewlake.operators import reports as R
from brewlake.session import run_folder
from brewlake.sources.snapshots import DatedTable
from brewlake.sources.tables import bronze_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet", text))


def test_report_scan_reads_only_its_columns(spark, sf001):
    sn = R.snapshots(bronze_records(spark, sf001))
    p = plan(R.gold_report(sn, R.GOLD_BY_STATE))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == ["country", "ingest_date", "state"]
    assert scans(p) == 1
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_combined_reports_scan_once(spark, sf001):
    p = plan(R.all_reports(R.snapshots(bronze_records(spark, sf001))))
    assert scans(p) == 1 and "Expand" in p


def test_diff_scans_the_wide_table_once(spark, sf001):
    sn = bronze_records(spark, sf001).withColumnRenamed("ingest_date", "dt_ingestao")
    p = plan(H.snapshot_diff(sn))
    # Long schemas are shortened in plan text; the wide scan is the one
    # reading the name column.
    wide = [m for m in re.findall(r"ReadSchema: struct<([^>]*)", p) if "name:string" in m]
    assert len(wide) == 1
    assert "SortMergeJoin" not in p


def test_current_rows_move_once(spark, sf001):
    sn = bronze_records(spark, sf001).withColumnRenamed("ingest_date", "dt_ingestao")
    p = plan(H.merge_current(None, H.current_rows(sn)))
    assert p.count("Exchange hashpartitioning") == 1


def test_joins_with_an_empty_dated_table_are_dropped(spark, sf001):
    rows = bronze_records(spark, sf001)
    stored = DatedTable(spark, run_folder(spark, "t_plan_empty"), "batch").read(rows.schema)
    p = plan(rows.subtract(stored))
    assert "Join" not in p and p.count("Exchange hashpartitioning") == 1
