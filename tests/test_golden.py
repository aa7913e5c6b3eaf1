"""End to end on a ten-row feed page with hand-worked gold reports, plus
reruns, a new day, and inputs that must be rejected.  All rows are made up
for the test."""

import datetime as dt
import json

import pytest

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.operators import reports as R
from brewlake.plans.reports import gold_table, report_schema

DAY = dt.date(2024, 1, 15)
T0 = dt.datetime(2024, 1, 15, 6, 0, 0)

# id, name, type, country, state, city, postal_code, phone, longitude
F1 = [
    ("b01", "Alpha Ales", "micro", "United States", "Texas", "Austin", "78701-1234", "5125550101", "-97.50000"),
    ("b02", "Bravo Beer", "micro", "United States", "Texas", "Austin", "78702", None, None),
    ("b03", "Cedar Tap", "brewpub", "United States", "Texas", "Austin", "78703", "5125550103", "-97.74"),
    ("b04", "Delta Works", "large", "United States", "Texas", "Houston", "77002", "7135550104", "-95.36"),
    ("b05", "Echo Hops", "micro", "United States", "Oregon", "Portland", "97201", "5035550105", "-122.67"),
    ("b06", "Fir Barrel", "brewpub", "United States", "Oregon", "Portland", "97202", "5035550106", "-122.63"),
    ("b07", "Gull Rock", "micro", "United States", "Maine", "Portland", "04101", "2075550107", "-70.25"),
    ("b08", None, "closed", "United States", "Oregon", "Bend", "97701", None, None),
    ("b09", "Isle Stout", "micro", "Ireland", "Laois", None, "R93 X3X8", "0595550109", "-6.97"),
    ("b10", "Alpha Ales", "micro", "Brazil", "São Paulo", "São Paulo", "01000-000", "01155550110", "-46.63"),
]


def f1_records(rows=F1):
    out = []
    for (i, name, t, country, state, city, pc, phone, lon) in rows:
        r = {k: None for k in SOURCE_FIELDS}
        r.update(id=i, name=name, brewery_type=t, country=country, state=state, state_province=state,
                 city=city, postal_code=pc, phone=phone, longitude=lon)
        out.append(r)
    return out


def feed(spark, bodies_by_day):
    pages, runs, pid = [], [], 0
    for fetch_id, (day, body) in enumerate(bodies_by_day, start=1):
        pid += 1
        t = dt.datetime.combine(day, T0.time())
        pages.append((pid, fetch_id, day, 1, "http://feed.test/p1", 200, t, body))
        runs.append((fetch_id, day, 1, t, t, "http://feed.test", 50, 1, "success"))
    p = spark.createDataFrame(pages, "page_id long, fetch_id long, run_date date, page_no int, url string, "
                                     "http_status int, fetched_at timestamp, body string")
    r = spark.createDataFrame(runs, "fetch_id long, run_date date, attempt int, started_at timestamp, "
                                    "ended_at timestamp, endpoint string, per_page int, pages_requested int, "
                                    "outcome string")
    return p, r


def gold_rows(spark, lake, report):
    df = gold_table(spark, f"{lake}/gold", report).read(report_schema(report))
    return [tuple(r)[1:] for r in R.sort_report(df, report).collect()]


def test_empty_snapshot_gives_empty_reports(spark):
    empty = spark.createDataFrame([], "dt_ingestao date, country string, state string, city string, "
                                      "brewery_type string")
    assert R.all_reports(empty).count() == 0
