"""Page verdicts, record extraction and attempt selection on small pages
built here.  All bodies, URLs and ids below are made up for the tests."""

import datetime as dt
import json

import pandas as pd

from brewlake.functions.columns import SOURCE_FIELDS
from brewlake.sources import pages as P

DAY = dt.date(2026, 10, 1)
T0 = dt.datetime(2026, 10, 1, 6, 0, 0)


def rec(i, **over):
    r = {k: None for k in SOURCE_FIELDS}
    r.update(id=f"id{i}", name=f"Brewery {i}", state="Texas", state_province="Texas")
    r.update(over)
    return r


def page(page_id, fetch_id, page_no, body, status=200, seconds=0):
    return (page_id, fetch_id, DAY, page_no, f"http://feed.test/p{page_no}", status,
            T0 + dt.timedelta(seconds=seconds), body)


PAGE_SCHEMA = ("page_id long, fetch_id long, run_date date, page_no int, url string, "
               "http_status int, fetched_at timestamp, body string")
RUN_SCHEMA = ("fetch_id long, run_date date, attempt int, started_at timestamp, ended_at timestamp, "
              "endpoint string, per_page int, pages_requested int, outcome string")


def test_verdicts(spark):
    good = json.dumps([rec(1), rec(2)])
    bodies = [
        page(1, 1, 1, good),
        page(2, 1, 2, None, status=None),
        page(3, 1, 3, '{"message": "slow down"}', status=429),
        page(4, 1, 4, good[:40]),                       # cut off mid-record
        page(5, 1, 5, '{"message": "not found"}'),      # 200 with an object
        page(6, 1, 6, "[]"),
        page(7, 1, 7, '[1, {"id": "x"}]'),
        page(8, 1, 8, json.dumps([rec(3)], indent=4)),
        page(9, 1, 9, '[{"id": "a"}] trailing'),
        page(10, 1, 10, None),
        page(11, 1, 11, "429 Too Many Requests"),
        page(12, 1, 12, good + good),                   # two documents in one body
        page(13, 1, 13, '{"a": 1}{"b": 2}'),
        page(14, 1, 14, good + "]"),
        page(15, 1, 15, "[1], [2]"),
        page(16, 1, 16, ""),
        page(17, 1, 17, "null"),
    ]
    df = spark.createDataFrame(bodies, PAGE_SCHEMA)
    got = {r.page_id: (r.verdict, r.records) for r in P.classify_pages(df).collect()}
    assert got == {1: ("ok", 2), 2: ("no_response", None), 3: ("http_error", None),
                   4: ("malformed", None), 5: ("not_array", None), 6: ("empty", 0),
                   7: ("not_array", None), 8: ("ok", 1), 9: ("malformed", None),
                   10: ("malformed", None), 17: ("not_array", None),
                   **{n: ("malformed", None) for n in range(11, 17)}}


def test_records_keep_text_and_numbers(spark):
    body = ('[{"id": "a", "postal_code": "04101", "phone": 5551234, "longitude": -97.50000,'
            ' "name": "Caf\\u00e9 Brew", "city": " Spaced ", "checked_on": "2026-10-01"},'
            ' {"id": "b", "phone": null}]')
    df = P.parse_pages(spark.createDataFrame([page(1, 1, 1, body)], PAGE_SCHEMA))
    rows = {r.id: r for r in P.records(df, ["page_id"]).collect()}
    a, b = rows["a"], rows["b"]
    assert a.postal_code == "04101" and a.phone == "5551234" and a.name == "Café Brew"
    assert float(a.longitude) == -97.5 and a.city == " Spaced " and a.checked_on == "2026-10-01"
    assert b.phone is None and b.checked_on is None and b.item_no == 1


def brute_force_winners(pages: pd.DataFrame, runs: pd.DataFrame, verdicts: dict, keys: dict):
    """Plain pandas restatement of the attempt rules, for comparison."""
    out = {}
    for (endpoint, day), grp in runs.groupby(["endpoint", "run_date"]):
        best = None
        for _, run in grp.sort_values(["attempt", "fetch_id"]).iterrows():
            p = pages[pages.fetch_id == run.fetch_id]
            good = p[p.page_id.map(lambda i: verdicts[i][0] in ("ok", "empty"))]
            chosen = good.sort_values(["fetched_at", "page_id"]).groupby("page_no").tail(1)
            complete = set(range(1, run.pages_requested + 1)) <= set(chosen.page_no)
            n = sum(verdicts[i][1] for i in chosen.page_id)
            present = set().union(*[keys[i] for i in chosen.page_id]) if len(chosen) else set()
            if complete and n > 0 and set(SOURCE_FIELDS) <= present:
                best = run.fetch_id
                break
        if best is not None:
            out[(endpoint, day)] = best
    return out
