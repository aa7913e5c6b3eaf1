"""Lines that repeat, or nearly repeat, earlier lines of the corpus.

A line is the set of its five-word shingles, and a line is removed when an
earlier one, in order of doc_id and line number, has a Jaccard similarity of
at least 0.8 with it.  This is an exact set-similarity join:

* Shingles are put in one order for all lines, rare ones first.  Two similar
  sets then share a shingle within their first few, their prefixes, so only
  prefixes are indexed.  Rarity is a count per hash bucket over the whole
  corpus, a table of fixed size; the order decides the cost, not the result.
* Lines with equal sets count once; all but their first occurrence go.
* Different sets that share a prefix shingle are compared if their sizes allow
  the similarity, and if enough shingles can follow the shared one.  Their
  Jaccard similarity is computed from the lines' words.  A large group is dealt
  into blocks; a line without a match in its own block visits all others.

A line of fewer than five words is one shingle.  Lines without words, such as
rules and blank lines, stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.llm.tables import (complete_groups, hash_powers, keyed_texts, numbered_slices, packed_texts, schema_with_id, table,
                                 text_bytes, unpacked, with_found, word_hashes)
from brewlake.session import materialize

SHINGLE_WORDS = 5
#: Least Jaccard similarity, in hundredths.
SIMILARITY = 80
#: Buckets in which shingles are counted, by the first 16 bits of the hash.
BUCKETS = 1 << 16
#: Bytes of text that are cut into shingles at once.
BLOCK = 1 << 19
#: Different lines that a task holds at once to compare others with, about.
COMPARED_TOGETHER = 1000
#: What a byte reads as: letters in lower case, digits, line ends and all
#: non-ASCII signs as they are, anything else as a space between words.
READ_AS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or b == 10 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _blocks(texts: Iterable[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """(row, number of the first line, text), with long texts cut at line
    ends."""
    for row, text in enumerate(texts):
        line = at = 0
        while len(text) - at > BLOCK and (end := text.find(b"\n", at + BLOCK)) >= 0:
            yield row, line, text[at:end]
            line += text.count(b"\n", at, end) + 1
            at = end + 1
        yield row, line, text[at:]


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(line number, shingle hash) of every shingle, repeats included, with
    lines numbered through all texts."""
    data = np.frombuffer(b"\n" + b"\n".join(texts).translate(READ_AS) + b"\n", np.uint8)
    words, starts = word_hashes(data)
    _, powers, inverses = hash_powers(1 << max(20, len(data).bit_length()), 0)
    line = np.cumsum(data == 10, dtype=np.int32)[starts] - 1
    sizes = np.bincount(line)
    last = np.cumsum(sizes)
    at = np.arange(len(words))
    stop = last[line]
    at = at[(at + SHINGLE_WORDS <= stop) | (at == stop - sizes[line])]
    sums = np.append(np.uint64(0), np.cumsum((words ^ words >> np.uint64(29)) * powers[:len(words)]))
    hashed = (sums[np.minimum(at + SHINGLE_WORDS, stop[at])] - sums[at]) * inverses[at]
    return line[at], (hashed ^ hashed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)


def prefix_size(size: np.ndarray | int) -> np.ndarray | int:
    """How many of a set's first shingles every similar set shares one of."""
    return size - -(-size * SIMILARITY // 100) + 1


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(48)).astype(np.int64)


def _line_sets(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, same) of every line with words; lines with
    one ``same`` have the same shingles.  Each task adds rows of (bucket, n),
    the number of its shingles in each bucket; in lines' rows these are NULL."""
    schema = schema_with_id(texts, "text_hash long, line long, same long, bucket long, n long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, id_type = np.zeros(BUCKETS, np.int64), pa.null()
        for batch in batches:
            id_type = batch["doc_id"].type
            for part, rows, offsets in numbered_slices(_blocks(text_bytes(batch["text"])), BLOCK):
                line, hashed = shingles(part)
                totals += np.bincount(_bucket(hashed), minlength=BUCKETS)
                number, same, _ = _same(line, hashed)
                counts = np.array([text.count(b"\n") + 1 for text in part])
                text = np.repeat(np.arange(len(part)), counts)[number]
                where, none = pa.array(rows[text]), pa.nulls(len(text), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(where), batch["text_hash"].take(where),
                     pa.array(offsets[text] + number - (np.cumsum(counts) - counts)[text]), pa.array(same), none, none],
                    names=schema.names)
        found = np.flatnonzero(totals)
        if len(found):
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(found), id_type), none, none, none, pa.array(found), pa.array(totals[found])],
                                             names=schema.names)

    return texts.mapInArrow(run, schema)


def _rarity(counts: DataFrame) -> np.ndarray:
    """For each bucket, a class from 0 to 63 that grows with the logarithm of
    the number of the corpus's shingles in it."""
    totals = np.zeros(BUCKETS)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return np.minimum(2 * np.log2(1 + totals), 63).astype(np.uint64)


def _same(line: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line number, hash of its shingles in any order, first shingle) of
    each line."""
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
    mixed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    same = np.add.reduceat(mixed ^ mixed >> np.uint64(32), first) if len(first) else mixed
    return line[first], same.view(np.int64), first


def prefixes(texts: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, ...]:
    """(shingle, same, size, place) for the prefix of each different set among
    the texts' lines.  A shingle reads as its rarity class and 38 bits of its
    hash, so that sorting numbers sorts each line's set by rarity."""
    line, hashed = shingles(texts)
    number, same, first = _same(line, hashed)
    within = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(line))))
    ranked = np.unique(within << np.uint64(44) | rarity[_bucket(hashed)] << np.uint64(38) | hashed & np.uint64((1 << 38) - 1))
    owner = (ranked >> np.uint64(44)).astype(np.int64)
    size = np.bincount(owner, minlength=len(first))
    place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    new = np.zeros(len(first), bool)
    new[np.unique(same, return_index=True)[1]] = True
    kept = new[owner] & (place < prefix_size(size)[owner])
    owner = owner[kept]
    return (ranked[kept] & np.uint64((1 << 44) - 1)).astype(np.int64), same[owner], size[owner], place[kept]


def with_partner(shingle: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of rows in order of shingle and size, which can be half of a similar
    pair whose first common shingle this is.

    Such a pair has nothing in common before the shingle.  That bounds the
    overlap, and so the size that a partner can have: its ``reach``.  A row
    stays if a smaller or a larger one may reach it and be reached by it."""
    if not len(size):
        return np.zeros(0, bool)
    new = np.append(True, shingle[1:] != shingle[:-1])
    group = np.cumsum(new) - 1
    reach = np.maximum((size - place) * (100 + SIMILARITY) // SIMILARITY - size, 0)
    # Numbers of different groups lie apart, so that a maximum over all rows
    # so far is one over the row's group.
    apart = int(max(reach.max(), size.max())) + 1
    before = np.append(-1, np.maximum.accumulate(reach + group * apart)[:-1]) - group * apart
    back = group[-1] - group
    after = np.append(np.maximum.accumulate((reach + back * apart)[::-1])[::-1][1:], -1) - back * apart
    smallest, following = size[new][group], np.append(size[1:], 0)
    return (before >= size) & (smallest <= reach) | (after >= size) & (following <= reach)


def _sharing_sets(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(members, same, place) of different sets that share a prefix shingle
    with others of a similar size.  ``members`` names the group; near copies
    share many shingles, so groups with the same members count once, with
    each set's place of the smallest shingle."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)
    names = ["shingle", "same", "size", "place"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in numbered_slices(_blocks(text_bytes(batch["text"])), BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in prefixes(part, shared.value)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "shingle", 10_000):
            shingle, size, same, place = (rows[c].to_numpy() for c in ("shingle", "size", "same", "place"))
            by = np.lexsort((same, size, shingle))
            shingle, size, same, place = shingle[by], size[by], same[by], place[by]
            new = np.append(True, (shingle[1:] != shingle[:-1]) | (same[1:] != same[:-1]))
            shingle, size, same, place = shingle[new], size[new], same[new], place[new]
            kept = with_partner(shingle, size, place)
            shingle, same, place = shingle[kept], same[kept], place[kept]
            first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])[:len(shingle)])
            mixed = same.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            members = np.add.reduceat((mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9), first) if len(first) else mixed
            members = np.repeat(members, np.diff(np.append(first, len(shingle)))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (members, same, shingle, place)], names=["members", "same", "shingle", "place"])

    schema = "shingle long, same long, size long, place long"
    return (texts.select("text").mapInArrow(index, schema).repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(run, "members long, same long, shingle long, place long")
            .groupBy("members", "same").agg(F.min(F.struct("shingle", "place")).alias("at")).select("members", "same", "at.place"))


def word_shingles(words: list[bytes]) -> frozenset[bytes]:
    return frozenset(b" ".join(words[at:at + SHINGLE_WORDS]) for at in range(max(1, len(words) - SHINGLE_WORDS + 1)))


def similar(here: frozenset[bytes], place: int, there: frozenset[bytes], place_there: int) -> bool:
    """Whether two sets are similar; the places are those of a shingle that
    both have, in each set's order."""
    needed = -(-SIMILARITY * (len(here) + len(there)) // (100 + SIMILARITY))
    possible = min(place, place_there) + min(len(here) - place, len(there) - place_there)
    return possible >= needed and min(len(here), len(there)) >= needed and len(here & there) >= needed


def later_matches(sets: list[frozenset[bytes]], places: list[int]) -> Iterator[int]:
    """Of sets in order of occurrence, which are similar to an earlier one.
    ``places`` has the shared shingle's place in each set's order.  Sets that
    matched most recently are tried first, so a large group of near copies
    takes few comparisons each."""
    earlier: list[int] = []
    for at, (here, place) in enumerate(zip(sets, places)):
        for rank, other in enumerate(earlier):
            if similar(here, place, sets[other], places[other]):
                earlier.insert(0, earlier.pop(rank))
                yield at
                break
        earlier.append(at)


def _matches_in_group(lines: DataFrame) -> DataFrame:
    """(same): the sets that are similar to an earlier one with the same
    ``members``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "members"):
            members, same, places = rows["members"].to_numpy(), rows["same"].to_numpy(), rows["place"].to_pylist()
            sets = [word_shingles(words.split()) for words in rows["words"].to_pylist()]
            bounds = np.append(np.flatnonzero(np.append(True, members[1:] != members[:-1])), len(members)).tolist()
            found = [a + at for a, b in zip(bounds, bounds[1:]) for at in later_matches(sets[a:b], places[a:b])]
            yield pa.RecordBatch.from_arrays([pa.array(same[found])], names=["same"])

    return (lines.repartition("members").sortWithinPartitions("members", "doc_id", "text_hash", "line")
            .mapInArrow(compare, "same long").distinct())


def _matches_of_visitors(lines: DataFrame) -> DataFrame:
    """(same): the sets with ``visits`` that are similar to an earlier one
    without, with the same ``members``.  Visitors are read one by one, so only
    the others are held."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            found = []
            columns = ("members", "visits", "same", "place", "words", "doc_id", "text_hash", "line")
            for members, visits, same, place, words, *at in zip(*(batch[c].to_pylist() for c in columns)):
                if members != group:
                    group, held = members, []
                here, order = word_shingles(words.split()), (at[0] is not None, *at)
                if not visits:
                    held.append((order, here, place))
                elif any(earlier < order and similar(here, place, there, other) for earlier, there, other in held):
                    found.append(same)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["same"])

    return lines.repartition("members").sortWithinPartitions("members", "visits").mapInArrow(compare, "same long").distinct()


def _similar_to_earlier(packed: DataFrame, sharing: DataFrame, firsts: DataFrame) -> DataFrame:
    """(same): the sets whose first line has a similar earlier line."""
    sharing = materialize(sharing)
    large = sharing.groupBy("members").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).alias("blocks")).where("blocks > 1")
    wanted = (sharing.join(firsts, "same").groupBy("first.doc_id", "first.text_hash")
              .agg(F.collect_list(F.struct("members", "same", "place", "first.line")).alias("lines")))
    cut_schema = schema_with_id(packed, "text_hash long, members long, same long, place long, line long, words binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(unpacked(batch["packed"])):
                lines = text.translate(READ_AS).split(b"\n")
                members, same, place, line = batch["lines"][row].values.flatten()
                owner = pa.array(np.full(len(line), row))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(owner), batch["text_hash"].take(owner), members, same, place, line,
                     pa.array([lines[at] for at in line.to_pylist()], pa.binary())], names=cut_schema.names)

    # With ``row``, Spark can reuse the exchange for cutting the lines out.
    lines = with_found(packed, wanted, "inner").select("row", "doc_id", "text_hash", "packed", "lines").mapInArrow(cut, cut_schema)
    if large.isEmpty():
        return _matches_in_group(lines)
    # Lines of small groups have no ``home``.
    lines = materialize(lines.join(F.broadcast(large), "members", "left").withColumn("home", F.pmod(F.xxhash64("same"), "blocks")))
    at_home = lines.withColumn("members", F.xxhash64("members", "home"))
    found = materialize(_matches_in_group(at_home))
    visitors = (lines.where("home IS NOT NULL").join(found, "same", "left_anti")
                .withColumn("visited", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("visited <> home")
                .withColumn("members", F.xxhash64("members", "visited")).drop("visited"))
    both = (at_home.where("home IS NOT NULL").withColumn("visits", F.lit(False))
            .unionByName(visitors.withColumn("visits", F.lit(True))))
    return found.unionAll(_matches_of_visitors(both)).distinct()


def _cleaned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, text, n_lines, n_removed): each row's other columns as a struct,
    and its text without repeated lines."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    packed = packed_texts(docs, id_col, text_col)
    found = materialize(_line_sets(texts))
    sets = found.where("bucket IS NULL").select("doc_id", "text_hash", "line", "same")
    rarity = _rarity(found.where("bucket IS NOT NULL"))
    place = F.struct("doc_id", "text_hash", "line")
    firsts = materialize(sets.groupBy("same").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")))
    similar = _similar_to_earlier(packed, _sharing_sets(texts, rarity), firsts.drop("n")).withColumn("similar", F.lit(True))
    matched = firsts.join(similar, "same", "left").where((F.col("n") > 1) | F.col("similar"))
    removed = (sets.select("same", place.alias("place")).join(matched, "same")
               .where(F.col("similar").isNotNull() | ~F.col("place").eqNullSafe(F.col("first")))
               .groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.line").alias("removed")))
    marked = with_found(packed, removed, "left").select("row", "packed", "removed")
    schema = T.StructType([marked.schema["row"], *T.StructType.fromDDL("text string, n_lines long, n_removed long").fields])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, cuts = [], [], []
            for text, there, gone in zip(unpacked(batch["packed"]), batch["packed"].is_valid().to_pylist(), batch["removed"].to_pylist()):
                lines, gone = text.split(b"\n"), set(gone or ())
                kept.append(b"\n".join([line for at, line in enumerate(lines) if at not in gone]) if there else None)
                counts.append(len(lines))
                cuts.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())],
                                             names=schema.names)

    return marked.mapInArrow(cut_out, schema)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with repeated lines removed from the text.  A
    row without an id comes before all others, and rows that repeat a document
    lose the same lines.  A document may end up empty; NULL texts stay NULL."""
    return _cleaned(docs, id_col, text_col).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that came earlier in the corpus, with
    the number of lines it had and of those removed."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return _cleaned(docs, "doc_id", "text").select("row.doc_id", "n_lines", "n_removed", "text")
