"""Stretches of a text that repeat the same words over and over.

Crawled texts contain menus, tickers and stuck generators: "buy now buy now
buy now ...".  Such a run has a smallest period, the number of words after
which it repeats.

The search follows diagonals: going through the words in order, an earlier
occurrence ``lag`` words back lengthens the match of that lag, and a match that
ends and was long enough gives a run.  Frequent words have very many earlier
occurrences, so words alone would make a number of lags that grows with the
square of the text.  Blocks of 1, 2, 4, ... words keep the lags sparse: a block
at least as long as the period recurs inside its run exactly one period back and
not sooner, so its nearest earlier occurrence is the only lag to follow, and
blocks of one length find all periods from half of that length to all of it.
A text of n words then has at most n active lags per block length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tables import keyed_texts, schema_with_id, slices, text_bytes

#: A run has at least this many words and repeats its period this many times.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Bytes of text that are searched at once; a longer text is searched alone.
SLICE_BYTES = 4 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run among numbered words, by start and
    then period.  Equal numbers are equal words."""
    runs = [np.empty((3, 0), np.int64)]
    places, blocks, size = np.arange(len(words)), np.asarray(words, np.int64), 1
    while len(places):
        order = np.argsort(blocks, kind="stable")
        again = np.append(False, blocks[order[1:]] == blocks[order[:-1]])
        lag = np.zeros(len(places), np.int64)
        lag[order[again]] = np.diff(places[order], prepend=0)[again]

        # Matches: neighbouring places with the same lag.  Only periods that
        # this block length is made for count.
        active = np.flatnonzero((lag > size // 2) & (lag <= size))
        at, back = places[active], lag[active]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(back) != 0))[:len(at)]
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        period = back[new]
        length = last + size - first + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        runs.append(np.array([(first - period)[long], length[long], period[long]]))

        # A longer block can only recur where both of its halves do.
        recurs = np.zeros(len(places), bool)
        recurs[order] = again | np.append(again[1:], False)
        number = np.full(len(words) + size, -1, np.int64)
        number[places[order]] = np.cumsum(~again)
        number[places[~recurs]] = -1
        places = places[recurs]
        places = places[number[places + size] >= 0]
        blocks = number[places] * (len(words) + 1) + number[places + size]
        size *= 2
    start, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _searched(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs, and its words without the repeats, joined by spaces.
    The texts are searched as one; their words have numbers of their own, so
    no run leaves a text."""
    split, numbers, numbered = [text.split() for text in texts], [], count()
    for words in split:
        known = defaultdict(numbered.__next__)
        numbers.extend([known[word] for word in words])
    starts = np.cumsum([0, *map(len, split)])
    found: list[list[dict]] = [[] for _ in texts]
    for start, length, period in zip(*(x.tolist() for x in find_runs(np.array(numbers, np.int64)))):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append({"start": start - int(starts[text]), "length": length, "period": period})
    for words, runs in zip(split, found):
        if runs:
            keep = np.ones(len(words), bool)
            for run in runs:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words[:] = [words[i] for i in np.flatnonzero(keep).tolist()]
    return found, [b" ".join(words) for words in split]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed), one row per input row.

    ``runs`` lists the periodic runs by start and period: each is as long as it
    can be, ``start`` is the number of its first word, and ``period`` is its
    smallest.  ``collapsed`` has the text's words joined by one space, without
    those that a run repeats after its first period.  Words end at ASCII white
    space.  NULL, empty and blank texts have no words: no runs, and '' as the
    collapsed text.  Rows with the same id, or none, stay separate rows."""
    texts = keyed_texts(docs, id_col, text_col)
    schema = schema_with_id(texts, f"runs {RUNS}, collapsed string")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(text_bytes(batch["text"]), SLICE_BYTES):
                found, collapsed = _searched(part)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(part)), pa.array(found, run_type), pa.array(collapsed, pa.string())],
                    names=schema.names)
                done += len(part)

    return texts.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For every document: how many periodic runs it has, the one that repeats
    most often (then the first, then the one of the shortest period; NULLs
    without runs), and digests of all runs and of the collapsed text."""
    # Compared as fractions, without rounding.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
