"""Benchmark passages in training documents, found with suffix arrays.

Texts are compared as words of ASCII letters and digits and of all non-ASCII
signs, with A-Z lower-cased.  A test item's windows are its runs of ten
consecutive words; an item of fewer words is one window.  Each task turns its
shard of documents into a suffix array over word numbers and looks up test
windows by binary search, which gives all places where they occur.  From such a
place on, a binary search in the sorted suffixes of the test items gives the
longest verbatim match.

Of both, only what can match takes part: a table of hashes tells which places of
a shard may start a window, and which windows may occur there.  So a shard's cost
follows its own size and its matches, not the size of the benchmark.  Test items
are broadcast in blocks of bounded size, one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import hash_powers, keyed_texts, schema_with_id, slices, table, text_bytes
from brewlake.session import materialize

WINDOW_WORDS = 10
#: Bytes of test items that are broadcast at once.
BLOCK_BYTES = 16 << 20
#: Bytes of documents that share one suffix array.
SHARD_BYTES = 4 << 20
#: What a byte reads as: itself, the lower-case letter, or a space between words.
READ_AS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

MATCH_SCHEMA = "n_words long, spans array<struct<start:long,end:long>>, longest long, item_ids array<string>"


def words(text: bytes) -> list[bytes]:
    return text.translate(READ_AS).split()


def prefix_hashes(numbers: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` tells the hash of any run of words."""
    _, powers, _ = hash_powers(1 << max(20, len(numbers).bit_length()), 0)
    mixed = (numbers.astype(np.int64) + 2).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(31)) * powers[:len(numbers)]))


def run_hashes(sums: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    _, _, inverses = hash_powers(1 << max(20, (len(sums) - 1).bit_length()), 0)
    hashed = (sums[starts + lengths] - sums[starts]) * inverses[starts]
    return (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def sorted_suffixes(numbers: np.ndarray, longest: int) -> np.ndarray:
    """All places, sorted by at least ``longest`` numbers from there on."""
    rank, known = numbers.astype(np.int64) + 2, 1
    order = np.argsort(rank, kind="stable")
    while known < longest:
        behind = np.append(rank[known:], np.zeros(min(known, len(rank)), np.int64))
        order = np.lexsort((behind, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(behind[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(1, new))
        known *= 2
    return order.astype(np.int32)


@dataclass
class TestWindows:
    """A block of test items: the numbers of their words, with -1 behind each
    item, and the sorted suffixes; and their distinct windows in order of hash,
    padded with -1, with their lengths and the items that hold each.  ``marks``
    has a bit for the first bits of each window's hash."""
    numbers: dict[bytes, int]
    words: np.ndarray
    suffixes: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    marks: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], width: int) -> TestWindows:
        numbers: dict[bytes, int] = {}
        held: dict[tuple[int, ...], tuple[int, dict[str, None]]] = {}
        every: list[int] = []
        longest = 0
        for item_id, text in items:
            row = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
            for at in range(max(1, len(row) - width + 1) if row else 0):
                held.setdefault(tuple(row[at:at + width]), (len(every) + at, {}))[1][item_id] = None
            every += [*row, -1]
            longest = max(longest, len(row) + 1)
        text = np.array(every, np.int32)
        lengths = np.array([len(w) for w in held], np.int64)
        starts = np.array([start for start, _ in held.values()], np.int64)
        hashes = run_hashes(prefix_hashes(text), starts, lengths)
        order = np.argsort(hashes)
        windows = np.full((len(held), width), -1, np.int32)
        for at, window in enumerate(held):
            windows[at, :len(window)] = window
        owners = [list(ids) for _, ids in held.values()]
        marks = np.zeros(max(8, 1 << (8 * len(held)).bit_length()), bool)
        marks[hashes >> np.uint64(65 - len(marks).bit_length())] = True
        return cls(numbers, text, sorted_suffixes(text, longest), windows[order], lengths[order], hashes[order],
                   np.packbits(marks, bitorder="little"), [owners[at] for at in order.tolist()])

    @cached_property
    def sums(self) -> np.ndarray:
        return prefix_hashes(self.words)

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be that of a window."""
        first = (hashes >> np.uint64(65 - (8 * len(self.marks)).bit_length())).astype(np.int64)
        return (self.marks[first >> 3] >> (first & 7).astype(np.uint8) & 1).astype(bool)

    def having(self, hashes: np.ndarray) -> np.ndarray:
        """The windows that have one of the hashes."""
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        found = [low[:0]]
        while len(low := low[going := low < high]):
            found.append(low)
            low, high = low + 1, high[going]
        return np.unique(np.concatenate(found))


def candidates(numbers: np.ndarray, sums: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """(places, windows) with equal hashes: places where a window may start, and
    the windows that may occur.  A word that no test item uses has number 0 and
    ends a match.  ``numbers`` ends with 0."""
    breaks = np.flatnonzero(numbers == 0)
    places = np.flatnonzero(numbers)
    ahead = breaks[np.searchsorted(breaks, places)] - places
    starts, hashes = [places[:0]], [tests.hashes[:0]]
    for length in np.unique(tests.lengths).tolist():
        here = places[ahead >= length]
        hashed = run_hashes(sums, here, length)
        marked = tests.marked(hashed)
        starts.append(here[marked])
        hashes.append(hashed[marked])
    return np.unique(np.concatenate(starts)), tests.having(np.unique(np.concatenate(hashes)))


def suffix_array(numbers: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The places, sorted by the ``width`` words that follow."""
    return places[np.lexsort([numbers[places + k] for k in reversed(range(width))])]


def _bound(numbers: np.ndarray, suffixes: np.ndarray, windows: np.ndarray, after: bool) -> np.ndarray:
    """For each window, the first suffix that is not before it, or with
    ``after`` the first that is behind all suffixes starting with it."""
    width = windows.shape[1]
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(suffixes), np.int64)
    while (going := low < high).any():
        middle = (low + high) // 2
        here = numbers[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + np.arange(width)]
        differs = (here != windows) & (windows >= 0)
        first = differs.argmax(axis=1)[:, None]
        sign = np.sign(np.take_along_axis(here, first, 1) - np.take_along_axis(windows, first, 1))[:, 0]
        before = np.where(differs.any(axis=1), sign < 0, after)
        low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
    return low


def longest_matches(numbers: np.ndarray, sums: np.ndarray, places: np.ndarray, tests: TestWindows) -> np.ndarray:
    """For each place, how many words from there on stand in a test item just
    so.  The binary search ends between the two suffixes that agree longest, and
    visits both."""
    best = np.zeros(len(places), np.int64)
    low, high = np.zeros(len(places), np.int64), np.full(len(places), len(tests.suffixes), np.int64)
    while (going := low < high).any():
        middle = (low + high) // 2
        there = tests.suffixes[np.minimum(middle, len(tests.suffixes) - 1)].astype(np.int64)
        common, most = np.zeros(len(places), np.int64), np.minimum(len(numbers) - places, len(tests.words) - there) - 1
        while (common < most).any():
            half = (common + most + 1) // 2
            same = run_hashes(sums, places, half) == run_hashes(tests.sums, there, half)
            common, most = np.where(same, half, common), np.where(same, most, half - 1)
        best = np.where(going, np.maximum(best, common), best)
        before = tests.words[there + common] < numbers[places + common]
        low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
    return best


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """The runs of words that windows cover, longest matches first joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, bool)
    return [{"start": int(s), "end": int(e)} for s, e in zip(starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, -1)] if len(starts) else [])]


def search(texts: list[bytes], tests: TestWindows) -> Iterator[tuple[int, list[dict[str, int]], int, list[str]]]:
    """(words, matched runs, longest verbatim match, item ids) of each text."""
    width = tests.windows.shape[1]
    number = tests.numbers.get
    counts, rows = [], []
    for text in texts:
        found = [number(w, 0) for w in words(text)]
        counts.append(len(found))
        rows.append(np.array([*found, 0], np.int32))
    begins = np.cumsum([0, *(c + 1 for c in counts)])
    numbers = np.concatenate([*rows, np.zeros(width, np.int32)])
    sums = prefix_hashes(numbers)
    possible, wanted = candidates(numbers, sums, tests)
    suffixes, windows = suffix_array(numbers, possible, width), tests.windows[wanted]
    low, high = _bound(numbers, suffixes, windows, False), _bound(numbers, suffixes, windows, True)
    window = np.repeat(np.arange(len(low)), high - low)
    places = suffixes[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(window))]
    order = np.argsort(places, kind="stable")
    window, places = wanted[window[order]], places[order]
    longest = longest_matches(numbers, sums, places, tests)
    cuts = np.searchsorted(places, begins)
    for at, count in enumerate(counts):
        here = slice(cuts[at], cuts[at + 1])
        starts = places[here] - begins[at]
        items = {item for w in np.unique(window[here]).tolist() for item in tests.items[w]}
        yield count, _spans(starts, starts + tests.lengths[window[here]]), int(longest[here].max(initial=0)), sorted(items - {None})


def _matches_of_block(texts: DataFrame, shared: Broadcast[TestWindows]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for part in slices(text_bytes(batch["text"]), SHARD_BYTES) for row in search(part, shared.value)]
            counts, spans, longest, ids = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(longest, pa.int64()),
                 pa.array(ids, pa.list_(pa.string()))], names=["doc_id", "row", "n_words", "spans", "longest", "item_ids"])

    return texts.mapInArrow(run, schema_with_id(texts, "row long, " + MATCH_SCHEMA))


def _items(tests: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    return keyed_texts(tests, item_col, item_text_col).select(F.col("doc_id").cast("string").alias("doc_id"), "text")


def _blocks(items: DataFrame) -> Iterator[tuple[list[tuple[str, bytes]], bool]]:
    """Test items in blocks of about BLOCK_BYTES, read one at a time, and
    whether the block is the only one."""
    held: list[tuple[str, bytes]] = []
    size, only = 0, True
    for row in items.toLocalIterator():
        if held and size + len(row["text"]) > BLOCK_BYTES:
            yield held, False
            held, size, only = [], 0, False
        held.append((row["doc_id"], row["text"].encode()))
        size += len(row["text"])
    yield held, only


def matches(docs: DataFrame, tests: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id",
            text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, spans, longest, item_ids), one row per input row: the
    runs of words [start, end) that occurrences of test windows cover, the
    words of the longest match with one item from a window on, and the items, as text
    in text order, that own the windows.  Items without an id own none, but
    their windows count.  NULL texts have no words.  Each of several blocks is
    searched before the next is read, and their windows are joined per row."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    found: list[DataFrame] = []
    for block, only in _blocks(_items(tests, item_col, item_text_col)):
        if not only and not found:
            # Stored, so that a row has the same number for every block.
            texts = materialize(texts)
        shared = docs.sparkSession.sparkContext.broadcast(TestWindows.of(block, width))
        here = _matches_of_block(texts, shared)
        if only:
            return here.drop("row")
        found.append(materialize(here.where(F.size("spans") > 0) if found else here))
        shared.destroy()
    return _joined_blocks(found).drop("row")


def _joined_blocks(blocks: list[DataFrame]) -> DataFrame:
    """The matches of several blocks for each row."""
    keys = ["row", "doc_id", "n_words"]
    union = blocks[0]
    for block in blocks[1:]:
        union = union.unionAll(block)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, span: F.when((F.size(done) == 0) | (F.element_at(done, -1)["end"] < span["start"]), F.concat(done, F.array(span)))
        .otherwise(F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                             F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))))))
    return union.groupBy(*keys).agg(merged.alias("spans"), F.max("longest").alias("longest"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))


def drop_contaminated(docs: DataFrame, tests: DataFrame, width: int = WINDOW_WORDS, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents in which no window of a test item occurs, unchanged.  With
    several blocks of items, what one leaves is stored for the next."""
    for block, only in _blocks(_items(tests, item_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(TestWindows.of(block, width))
        docs = docs.where(~_holds_window(shared)(F.col(text_col)))
        if not only:
            docs = materialize(docs)
            shared.destroy()
    return docs


def _holds_window(shared: Broadcast[TestWindows]) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        return pa.array([bool(spans) for part in slices(text_bytes(texts), SHARD_BYTES) for _, spans, _, _ in search(part, shared.value)], pa.bool_())

    return holds


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words benchmark items cover, which items,
    and its longest verbatim match."""
    found = matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    length = lambda span: span["end"] - span["start"]
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + length(span))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"))
