"""Periodic runs against a search that tries every period at every place."""

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np

from brewlake.llm import periods

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def every_run(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = q
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - q]:
                at += 1
            length = at - start + q
            smaller = any(all(words[k] == words[k - p] for k in range(start - q + p, at)) for p in range(1, q))
            if length >= max(24, 3 * q) and not smaller:
                found.append((start - q, length, q))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def stuttering(rng, words):
    text = []
    while len(text) < words:
        root = [rng.choice("abcd") for _ in range(rng.randrange(1, 14))]
        text += (root * rng.randrange(1, 9))[:rng.randrange(1, 80)]
    return text


def test_runs_of_numbered_words():
    rng = random.Random(1)
    for _ in range(300):
        words = stuttering(rng, rng.randrange(200))
        found = periods.find_runs(np.array([ord(w) for w in words], np.int64))
        assert list(zip(*(x.tolist() for x in found))) == every_run(words)


def test_report_of_texts_with_odd_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(stuttering(rng, 150)) for _ in range(30)] + [None, "", " \t\n", "once", "a " * 5000, "  b\n" * 12]
    # One id occurs three times, and one row has none; names clash with the result's.
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (3, "z " * 24, "x", "y"), (None, texts[0], "x", "y")]
    want = []
    for i, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, periods.run_report(docs).collect()), key=str) == sorted(want, key=str)
    assert periods.run_report(docs.limit(0)).count() == 0


def test_long_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(periods, "SLICE_BYTES", 50)
    rows = [(i, f"start{i} " + "over and " * (12 + i), "", "") for i in range(9)]
    found = {r.doc_id: r for r in periods.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].runs == [(1, 24 + 2 * i, 2)] and found[i].collapsed == f"start{i} over and" for i in range(9))
