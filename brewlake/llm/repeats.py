"""Long passages that repeat anywhere in a corpus, byte for byte.

A byte is removed if a string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another.  Sorting every suffix of the
corpus would move it many times over, so suffixes meet only where a repeat is
possible:

1. Each string picks an anchor, the place of the smallest hash among its
   128-byte pieces.  The choice depends on the string alone, so equal strings
   have their anchors at the same distance.  Neighbouring strings share
   anchors: there is one for every 137 bytes or so.
2. Anchors are counted by their piece's hash and by the digest of all text
   that their strings cover.  Text that occurs again as a whole is repeated;
   an anchor whose piece occurs once has no repeats.
3. For the rest, mostly the ends of repeated passages, one copy of each
   different text is brought together with those that share its anchor, and
   their suffixes are sorted.  Prefix polynomial hashes and binary search find
   the common extension of two suffixes, so a comparison takes a logarithmic
   number of steps in the merge sort.  Neighbours that agree over the whole
   length are compared byte by byte; after a hash collision the sort is done
   again with other hashes.
4. An anchor that very many different texts share, such as one in boilerplate,
   would fill one task.  There strings are counted by 128-bit digests, which
   spreads the texts over all tasks.  Neighbouring strings count together: if
   what they have in common is unique, none repeats, and if all that they cover
   is the same wherever the common part is, all repeat.  Single strings are
   counted only in between, where a repeated passage begins or ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import (complete_groups, hash_powers, keyed_texts, numbered_slices, packed_texts, schema_with_id, table,
                                 text_bytes, unpacked, with_found)
from brewlake.session import materialize

LENGTH = 400
#: An anchor's piece is this part of the length.
PIECE_SHARE = 0.32
#: Bytes of text that are searched for anchors at once.
BLOCK = 1 << 19
#: Different texts around one anchor's piece that are sorted in one task.
SORTED_TOGETHER = 1000
#: Neighbouring strings that are counted together around a crowded anchor.
NEIGHBOURS = 16


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    padded = np.append(values, np.full(-len(values) % width, (1 << 64) - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For texts of at most about BLOCK bytes in all, the anchors with the
    strings that picked them: (text number, hash of the piece, digest of the
    strings' text, anchor, first and last start), places within the text."""
    data = b"".join(texts)
    piece = max(1, int(length * PIECE_SHARE))
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    numbers, powers, inverses = hash_powers(1 << max(BLOCK, len(data)).bit_length(), 1)
    sums = np.append(np.uint64(0), np.cumsum(numbers[np.frombuffer(data, np.uint8)] * powers[:len(data)]))
    hashes = (sums[piece:] - sums[:-piece]) * inverses[:len(data) - piece + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    ranked = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_sliding_minimum(ranked, length - piece + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    inside = np.ones(len(chosen), bool)
    for begin, end in zip(begins.tolist(), ends.tolist()):
        inside[max(begin, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    anchors = chosen[starts]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))
    first, last, anchor = starts[new], starts[np.append(new[1:], True)], anchors[new]
    digests = b"".join(blake2b(data[a:b + length], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist()))
    owner = np.searchsorted(begins, first, side="right") - 1
    at = begins[owner]
    return owner, hashes[anchor].view(np.int64), np.frombuffer(digests, np.int64), anchor - at, first - at, last - at


def _pieces(texts: Iterator[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """(row, offset, text) with long texts cut so that each string of
    ``length`` bytes is in exactly one piece."""
    for row, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), BLOCK):
            yield row, offset, text[offset:offset + BLOCK + length - 1]


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows, offsets in numbered_slices(_pieces(text_bytes(batch["text"]), length), BLOCK):
                owner, piece, digest, anchor, first, last = find_anchors(part, length)
                where = pa.array(rows[owner])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(where), batch["text_hash"].take(where), pa.array(piece), pa.array(digest),
                     *(pa.array((x + offsets[owner])) for x in (anchor, first, last))],
                    names=["doc_id", "text_hash", "piece", "digest", "anchor", "first", "last"])

    return texts.mapInArrow(run, schema_with_id(
        texts, "text_hash long, piece long, digest long, anchor long, first long, last long"))


class Suffixes:
    """Texts whose suffixes can be compared in logarithmically many steps."""

    def __init__(self, texts: list[bytes], length: int, seed: int):
        sizes = np.array([len(t) for t in texts])
        self.length, self.begins = length, np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        self.within = np.arange(sizes.sum()) - np.repeat(self.begins, sizes)
        numbers, powers, self.inverses = hash_powers(int(sizes.max()) + 1, seed)
        self.sums = np.append(np.uint64(0), np.cumsum(numbers[self.data[:-8]] * powers[self.within]))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the hashes of ``size`` bytes from a and from b agree."""
        return ((self.sums[a + size] - self.sums[a]) * self.inverses[self.within[a]]
                == (self.sums[b + size] - self.sums[b]) * self.inverses[self.within[b]])

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for the first ``length`` bytes from a against b."""
        result = np.zeros(len(a), np.int8)
        open_ = np.flatnonzero(~self.equal(a, b, self.length))
        x, y = a[open_], b[open_]
        low, high = np.zeros(len(x), np.int64), np.full(len(x), self.length - 1)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = self.equal(x, y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        result[open_] = np.where(self.data[x + low] < self.data[y + low], -1, 1)
        return result

    def really_equal(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether all pairs agree byte for byte, eight bytes at a time."""
        words = np.ndarray((len(self.data) - 7,), np.uint64, self.data.tobytes(), strides=(1,))
        steps = [*range(0, self.length - 7, 8), max(0, self.length - 8)]
        if self.length < 8:
            return all((self.data[a + k] == self.data[b + k]).all() for k in range(self.length))
        return all((words[a + k] == words[b + k]).all() for k in steps)


def merge_sorted(items: np.ndarray, begin: np.ndarray, end: np.ndarray,
                 compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Merge sort within many segments at once.  ``begin`` and ``end`` give
    each slot's segment.  In a round, every item finds its rank in the
    neighbouring run by binary search."""
    run = 1
    while len(slots := np.flatnonzero(end - begin > run)):
        first, stop, mine = begin[slots], end[slots], items[slots]
        block = (slots - first) // run
        low = start = np.minimum(first + (block ^ 1) * run, stop)
        high = np.minimum(start + run, stop)
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            sign = compare(items[middle], mine[going])
            behind = (sign < 0) | (sign == 0) & (block[going] & 1 == 1)
            low, high = low.copy(), high.copy()
            low[going[behind]], high[going[~behind]] = middle[behind] + 1, middle[~behind]
        items = items.copy()
        items[first + (block >> 1) * 2 * run + (slots - first - block * run) + (low - start)] = mine
        run *= 2
    return items


def repeated_starts(texts: list[bytes], group: np.ndarray, before: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, start) of the strings of ``length`` bytes that occur in
    more than one of the texts of a group; ``before`` is the anchor's place
    in each text, and only strings at one distance from it are compared."""
    counts = np.array([len(t) for t in texts]) - length + 1
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    distance = start - before[text]
    order = np.lexsort((distance, group[text]))
    text, start, distance = text[order], start[order], distance[order]
    new = np.append(True, (distance[1:] != distance[:-1]) | (group[text][1:] != group[text][:-1]))
    bounds = np.append(np.flatnonzero(new), len(text))
    segment = np.cumsum(new) - 1
    begin, end = bounds[segment], bounds[segment + 1]
    for seed in range(2, 100):
        suffixes = Suffixes(texts, length, seed)
        place = suffixes.begins[text] + start
        ranked = merge_sorted(np.arange(len(text)), begin, end, lambda a, b: suffixes.compare(place[a], place[b]))
        same = np.flatnonzero((segment[1:] == segment[:-1]) & suffixes.equal(place[ranked[1:]], place[ranked[:-1]], length))
        if suffixes.really_equal(place[ranked[same]], place[ranked[same + 1]]):
            break
    found = np.unique(np.append(ranked[same], ranked[same + 1]))
    return text[found], start[found]


def _digests(texts: list[bytes]) -> list[pa.Array]:
    """The 128-bit digests of texts as two columns of numbers."""
    joined = b"".join(blake2b(t, digest_size=16).digest() for t in texts)
    return [pa.array(half) for half in np.frombuffer(joined, np.int64).reshape(-1, 2).T]


def _small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def _neighbour_digests(covered: DataFrame, length: int, together: int) -> DataFrame:
    """(doc_id, text_hash, once, first, low, high, common1, common2, all1, all2):
    for neighbouring strings, which start ``low`` to ``high`` bytes behind
    ``first``, digests of the text that they have in common and of all that
    they cover.  The latter is NULL where the covered text ends before.
    Neighbours are counted off from the anchor, so they are the same in every
    text."""
    schema = schema_with_id(covered, "text_hash long, once boolean, first long, low long, high long, "
                                     "common1 long, common2 long, all1 long, all2 long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            rows, common, every = [], [], []
            for row, (text, before) in enumerate(zip(batch["covered"].to_pylist(), (batch["anchor"].to_numpy() - batch["first"].to_numpy()).tolist())):
                last = len(text) - length
                for high in range(before - (before - last) // together * together, -1, -together):
                    low = high - together + 1
                    rows.append((row, max(low, 0), min(high, last), low >= 0 and high <= last))
                    common.append(text[high:low + length])
                    every.append(text[max(low, 0):high + length])
            owner, low, high, whole = np.array(rows, np.int64).reshape(-1, 4).T
            there, owner = pa.array(whole.astype(bool)), pa.array(owner)
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(owner) for c in ("doc_id", "text_hash", "once", "first")), pa.array(low), pa.array(high),
                 *_digests(common), *(pc.if_else(there, half, none) for half in _digests(every))], names=schema.names)

    return covered.mapInArrow(run, schema)


def _string_digests(covered: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, once, start, string1, string2) of the strings that
    start in the covered texts' ``ranges``; the last two are its digest."""
    schema = schema_with_id(covered, "text_hash long, once boolean, start long, string1 long, string2 long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            texts, ranges = batch["covered"].to_pylist(), batch["ranges"].to_pylist()
            places = [(row, at) for row, some in enumerate(ranges) for r in some for at in range(r["low"], r["high"] + 1)]
            row, at = np.array(places, np.int64).reshape(-1, 2).T
            owner = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(owner) for c in ("doc_id", "text_hash", "once")), pa.array(batch["first"].to_numpy()[row] + at),
                 *_digests([texts[r][k:k + length] for r, k in places])], names=schema.names)

    return covered.mapInArrow(run, schema)


def _repeats_among_many(covered: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, start, end) of repeats around crowded anchors."""
    groups = materialize(_neighbour_digests(covered, length, min(NEIGHBOURS, length)))
    shared = groups.groupBy("common1", "common2").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.count("all1") == F.count(F.lit(1))) & (F.min("all1") == F.max("all1")) & (F.min("all2") == F.max("all2"))).alias("settled"))
    open_ = materialize(groups.join(shared.where("n > 1"), ["common1", "common2"])
                        .select("doc_id", "text_hash", "once", "first", "low", "high", F.coalesce("settled", F.lit(False)).alias("settled")))
    alike = open_.where("settled AND once").select(
        "doc_id", "text_hash", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))
    ranges = (open_.where("NOT settled").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("first").alias("_first"))
              .agg(F.collect_set(F.struct("low", "high")).alias("ranges")))
    same = covered["doc_id"].eqNullSafe(F.col("_id")) & (covered["text_hash"] == F.col("_hash")) & (covered["first"] == F.col("_first"))
    strings = materialize(_string_digests(covered.join(ranges, same).select("doc_id", "text_hash", "once", "first", "covered", "ranges"), length))
    again = strings.groupBy("string1", "string2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    single = strings.where("once").join(again, ["string1", "string2"]).select(
        "doc_id", "text_hash", "start", (F.col("start") + length).alias("end"))
    return alike.unionAll(single)


def _ends_of_repeats(packed: DataFrame, open_anchors: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, start, end) of repeats among different texts that
    share an anchor's piece."""
    wanted = open_anchors.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("piece", "once", "crowded", "anchor", "first", "last")).alias("anchors"))
    cut_schema = schema_with_id(packed, "text_hash long, piece long, once boolean, crowded boolean, anchor long, first long, covered binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(unpacked(batch["packed"])):
                anchors = batch["anchors"][row].values
                piece, once, crowded, anchor, first, last = anchors.flatten()
                covered = [text[a:b + length] for a, b in zip(first.to_pylist(), last.to_pylist())]
                same = pa.array(np.full(len(covered), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(same), batch["text_hash"].take(same), piece, once, crowded, anchor, first, pa.array(covered, pa.binary())],
                    names=cut_schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "piece"):
            first = rows["first"].to_numpy()
            text, start = repeated_starts(rows["covered"].to_pylist(), rows["piece"].to_numpy(), rows["anchor"].to_numpy() - first, length)
            once = rows["once"].to_numpy()[text]
            text, start = text[once], start[once]
            if len(text):
                new = np.append(True, (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1))
                head, tail = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
                owner = pa.array(text[head])
                at = first[text[head]]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].combine_chunks().take(owner), rows["text_hash"].combine_chunks().take(owner),
                     pa.array(at + start[head]), pa.array(at + start[tail] + length)], names=["doc_id", "text_hash", "start", "end"])

    covered = materialize(with_found(packed, wanted, "inner").select("doc_id", "text_hash", "packed", "anchors").mapInArrow(cut, cut_schema))
    among_few = (covered.where(~F.col("crowded")).repartition("piece").sortWithinPartitions("piece")
                 .mapInArrow(compare, schema_with_id(packed, "text_hash long, start long, end long")))
    crowded = covered.where("crowded")
    return among_few if crowded.isEmpty() else among_few.unionAll(_repeats_among_many(crowded, length))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept), one row per input row: the removed
    runs of bytes [start, end), as long as possible, and the remaining bytes,
    which may end inside a character.  Texts are UTF-8, NULL is empty, and
    rows that repeat a document repeat each other's text."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    packed = packed_texts(docs.select(id_col, text_col), id_col, text_col)
    anchors = materialize(_anchor_table(texts, length))
    contents = anchors.groupBy("piece", "digest").agg(F.count(F.lit(1)).alias("n"))
    same_piece = Window.partitionBy("piece")
    shared = (contents.withColumn("kinds", F.count(F.lit(1)).over(same_piece)).withColumn("least", F.min("n").over(same_piece))
              .where((F.col("n") > 1) | (F.col("kinds") > 1))
              .select("piece", "digest", (F.col("n") == 1).alias("once"), ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("open"),
                      (F.col("kinds") > SORTED_TOGETHER).alias("crowded")))
    repeated = materialize(anchors.join(shared, ["piece", "digest"]))
    whole = repeated.where(~F.col("once")).select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    one_each = (repeated.where("open").groupBy("piece", "digest", "once", "crowded")
                .agg(F.min(F.struct("doc_id", "text_hash", "anchor", "first", "last")).alias("one"))
                .select("piece", "once", "crowded", "one.*"))
    spans = (whole.unionAll(materialize(_ends_of_repeats(packed, one_each, length))).groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    schema = schema_with_id(texts, "n_bytes long, removed array<struct<start:long,end:long>>, kept binary")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for row, text in enumerate(unpacked(batch["packed"])):
                runs, rest, at = _joined(batch["spans"][row]), [], 0
                for start, end in runs:
                    rest.append(text[at:start])
                    at = end
                sizes.append(len(text))
                removed.append([{"start": s, "end": e} for s, e in runs])
                kept.append(b"".join([*rest, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary())], names=schema.names)

    return with_found(packed, spans, "left").select("doc_id", "packed", "spans").mapInArrow(cut_out, schema)


def _joined(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    if not spans.is_valid:
        return []
    start, end = (x.to_numpy() for x in spans.values.flatten())
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    return list(zip(start[new].tolist(), end[np.append(new[1:], True)].tolist()))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats in the corpus, what remains,
    and a digest of that.  A character that was cut through reads as U+FFFD in
    the remaining text."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
