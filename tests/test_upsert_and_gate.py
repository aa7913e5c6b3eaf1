"""The current table is the same whatever the merge order and however often
a date is merged again; the required-keys gate names what is missing."""

import pytest
from pyspark.sql import functions as F

from brewlake.operators.reports import DAY
from brewlake.plans.history import upsert_current
from brewlake.plans.ingest import assert_required_keys, required_keys_check
from brewlake.session import run_folder
from brewlake.sources.tables import bronze_records
from tests.compare import normalise


def test_upsert_any_order_and_rerun(spark, odd):
    rows = bronze_records(spark, odd).withColumnRenamed("ingest_date", DAY)
    days = sorted(r[0] for r in rows.select(DAY).distinct().collect())
    all_at_once = upsert_current(spark, rows, run_folder(spark, "t_up_all") + "/current")
    root = run_folder(spark, "t_up_rev") + "/current"
    picked = [days[-1], days[0]] + days[len(days) // 2:len(days) // 2 + 2]
    for d in picked + [days[0], days[-1]]:
        out = upsert_current(spark, rows.where(F.col(DAY) == d), root)
    out = upsert_current(spark, rows, root)
    assert normalise(out.collect()) == normalise(all_at_once.collect())
    again = upsert_current(spark, rows.where(F.col(DAY) == days[3]), root)
    assert normalise(again.collect()) == normalise(all_at_once.collect())


def test_required_keys_gate(spark, sf001):
    checks = required_keys_check(spark, sf001)
    assert_required_keys(checks)  # every attempt of the test data passes
    failing = checks.limit(1).withColumn("missing_keys", F.array(F.lit("address_3"))) \
        .withColumn("passed", F.lit(False))
    with pytest.raises(ValueError, match="address_3"):
        assert_required_keys(failing)


def test_required_keys_gate_names_keys_of_every_attempt(spark):
    rows = [(i, ["name"] if i < 30 else ["phone"], False) for i in range(31)]
    with pytest.raises(ValueError, match="31 attempts.*'name', 'phone'"):
        assert_required_keys(spark.createDataFrame(rows, "fetch_id long, missing_keys array<string>, passed boolean"))
