"""Distinct breweries over ranges of days against exact counts."""

import pytest
from pyspark.sql import functions as F

from brewlake.plans import ranges
from brewlake.sources.tables import bronze_records


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_range_is_within_five_percent(spark, request, which):
    data = request.getfixturevalue(which)
    found = {(r.first_day, r.last_day, r.pais): r.approx_breweries for r in ranges.distinct_breweries_any_range(spark, data).collect()}
    listed = {}
    for r in bronze_records(spark, data, ["id", "country", "ingest_date"]).distinct().collect():
        listed.setdefault(r.country or None, {}).setdefault(r.ingest_date, set()).add(r.id)
    days = sorted({d for by_day in listed.values() for d in by_day})
    exact = {}
    for country, by_day in listed.items():
        for i, first in enumerate(days):
            ids = set()
            for last in days[i:]:
                ids |= by_day.get(last, set())
                if ids:
                    exact[first, last, country] = len(ids)
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_a_range_reads_summaries_only(spark, sf001, tmp_path):
    bronze = bronze_records(spark, sf001, ["id", "country", "ingest_date"])
    summaries = ranges.summarise_days(spark, bronze, str(tmp_path))
    day = summaries.agg(F.min("dt_ingestao")).first()[0]
    one = ranges.distinct_in_ranges(summaries, spark.createDataFrame([(day, day)], "first_day date, last_day date"))
    assert not any("bronze_records" in file for file in one.inputFiles())
    assert one.count() == bronze.where(F.col("ingest_date") == day).select(F.expr("nullif(country, '')")).distinct().count()
