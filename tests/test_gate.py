"""Half-empty days are held back until a full delivery comes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.plans import gate


@pytest.mark.parametrize("rows, earlier, want", [
    (1, [100, 100], (None, None, True)),
    (87, [100, 100, 100], (100.0, 87.5, False)),
    (88, [100, 100, 100], (100.0, 87.5, True)),
    (70, [90, 100, 110, 120], (105.0, 55.0, True)),  # The days scatter by 10.
    (50, [1000] * 9 + [50] * 14, (50.0, 43.75, True)),  # Only the latest 14 days count.
])
def test_limits(rows, earlier, want):
    assert gate.judge(rows, earlier) == want


def delivery(spark, sizes):
    day = F.date_add(F.lit(dt.date(2026, 9, 1)), F.col("d"))
    rows = spark.createDataFrame(list(sizes.items()), "d int, n int").select(day.alias("ingest_date"), F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    return rows.select(*[F.col("i").cast("string").alias(f) for f in SOURCE_FIELDS], "ingest_date", F.lit(dt.datetime(2026, 9, 1)).alias("landed_at"))
