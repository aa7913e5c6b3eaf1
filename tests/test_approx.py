"""Approximate reports stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from brewlake.plans import reports


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = reports.approx_distinct_breweries_by_state(spark, sf001)
    exact = reports.distinct_breweries_by_state(spark, sf001)
    keys = ["dt_ingestao", "pais", "estado"]
    j = approx.alias("a").join(exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys])
    assert j.count() == exact.count() == approx.count()
    worst = j.select(F.max(F.abs(F.col("a.approx_breweries") - F.col("e.breweries")) / F.col("e.breweries"))).first()[0]
    assert worst <= 0.05
    assert j.where(F.col("a.listings") != F.col("e.listings")).count() == 0


def test_quantiles_within_rank_error(spark, odd):
    got = {(r.dt_ingestao, r.pais): r for r in reports.approx_city_size_quantiles(spark, odd).collect()}
    from brewlake.operators.reports import count_by, snapshots
    from brewlake.sources.tables import bronze_records
    counts = count_by(snapshots(bronze_records(spark, odd)), ["country", "state", "city"])
    exact = {}
    for r in counts.collect():
        exact.setdefault((r.dt_ingestao, r.country), []).append(r.qtd_cervejarias)
    assert set(got) == set(exact)
    for key, values in exact.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.cities == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - target) <= slack for p in positions), (key, q, v, values)


def test_heavy_cities_cover_every_place_over_one_percent(spark, odd):
    got = {(r.pais, r.estado, r.cidades): r.est_share for r in reports.approx_heavy_cities(spark, odd).collect()}
    from brewlake.operators.reports import snapshots
    from brewlake.sources.tables import bronze_records
    sn = snapshots(bronze_records(spark, odd))
    total = sn.count()
    exact = {(r.country, r.state, r.city): 100.0 * r["count"] / total
             for r in sn.groupBy("country", "state", "city").count().collect()}
    for place, share in exact.items():
        if share >= 1.0:
            assert place in got and abs(got[place] - share) <= 0.1
    assert all(exact[p] >= 0.9 for p in got)
