"""Fetching over file:// addresses, so no network or server is needed.  The
pages and their records are made up."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from brewlake.sources.pages import classify_pages


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_fetch_times_in_any_time_zone(tmp_path, zone):
    code = """
from pyspark.sql import SparkSession, functions as F
from brewlake.sources.rest import fetch_pages, fetched
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
pages = [fetch_pages(spark, ["file:///none"]), fetched(spark.createDataFrame([("file:///none",)], "url string"))]
print([p.select(F.unix_micros("fetched_at")).first()[0] for p in pages])
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    now = dt.datetime.now(dt.timezone.utc).timestamp()
    assert all(0 <= now - micros / 1e6 < 120 for micros in json.loads(run.stdout.splitlines()[-1]))


def test_json_that_repeats_keys_or_imitates_the_end_mark(spark):
    bodies = ['[{"id":"1","id":"2"}]', '[{}],"<end>"]', '[{}] x', '[{"a":[1,{"b":null}]}]']
    pages = spark.createDataFrame([(i, b, 200) for i, b in enumerate(bodies)], "page_id int, body string, http_status int")
    found = {r.page_id: r.verdict for r in classify_pages(pages).collect()}
    assert found == {0: "ok", 1: "malformed", 2: "malformed", 3: "ok"}
