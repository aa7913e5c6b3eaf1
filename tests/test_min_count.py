"""Report groups up to a given size can be left out; shares are of all rows."""

import datetime as dt

from brewlake.operators import reports as R


def test_small_groups_are_left_out(spark):
    rows = [(dt.date(2026, 9, 1), t) for t in ["micro"] * 5 + ["nano"] * 2 + ["bar"] + [None] * 2]
    sn = spark.createDataFrame(rows, "dt_ingestao date, brewery_type string")
    report = lambda n: {r.tipo_cervejarias: (r[R.COUNT], r[R.GOLD_BY_TYPE.share]) for r in R.gold_report(sn, R.GOLD_BY_TYPE, n).collect()}
    assert report(0) == {"micro": (5, 50.0), "nano": (2, 20.0), "bar": (1, 10.0), None: (2, 20.0)}
    assert report(1) == {"micro": (5, 50.0), "nano": (2, 20.0), None: (2, 20.0)}
    assert report(2) == {"micro": (5, 50.0)}
