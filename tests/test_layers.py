"""Silver conforming, write-once and replace semantics, and crash recovery."""

import datetime as dt

import pytest

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.sources.snapshots import DatedTable
from brewlake.session import run_folder

D1, D2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
LANDED = dt.datetime(2026, 9, 1, 8, 0, 0)
BRONZE_SCHEMA = ", ".join(f"{f} string" for f in SOURCE_FIELDS) + ", ingest_date date, landed_at timestamp"


def row(i, day=D1, **over):
    r = {f: None for f in SOURCE_FIELDS}
    r.update(id=f"id{i}", name=f"Name {i}", brewery_type="micro", country="United States",
             state="Texas", city="Austin", postal_code="04101")
    r.update(over)
    return tuple(r[f] for f in SOURCE_FIELDS) + (day, LANDED)


def test_replace_mode_serves_the_latest_run(spark):
    root = run_folder(spark, "t_replace")
    table = DatedTable(spark, root, "d", mode="replace")
    schema = "d date, v long"
    table.write(spark.createDataFrame([(D1, 1), (D2, 2)], schema))
    table.write(spark.createDataFrame([(D1, 10)], schema))
    got = sorted((str(r.d), r.v) for r in table.read(spark.createDataFrame([], schema).schema).collect())
    assert got == [("2026-09-01", 10), ("2026-09-02", 2)]
    assert table.unreferenced_runs() == []


def test_bronze_of_one_date_reads_only_its_files(spark, tmp_path):
    from brewlake.plans.ingest import BRONZE_INGEST_SCHEMA, write_bronze

    for n in (1, 2):
        day = dt.date(2026, 10, n)
        # A made-up record with only its keys filled.
        row = {"endpoint": "feed", "run_date": day, "id": str(n)}
        records = spark.createDataFrame([tuple(row.get(f) for f in BRONZE_INGEST_SCHEMA.names)], BRONZE_INGEST_SCHEMA)
        bronze = write_bronze(spark, records, f"{tmp_path}/bronze", run_dates=[day])
        assert [r.id for r in bronze.collect()] == [str(n)]
        assert all(f"snapshot={day}" in name for name in bronze.inputFiles())
