"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set.  Two fingerprints link when they differ in at most
``max_bits`` bits.  To find links without comparing all pairs, a fingerprint
is cut into ``max_bits // 2 + 1`` segments: of two linked fingerprints, at
least one segment then differs in at most one bit.  Each segment is indexed
once per bit with that bit deleted, and two values that differ in at most one
bit share such a variant.  An exchange by variant brings them together, and
the whole fingerprints are compared there.

Only distinct fingerprints take part, so any number of copies of a text costs
one entry.  A variant that many different fingerprints share is searched by
growing connected groups, which reports a link for each fingerprint joined
instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brewlake.llm.tables import complete_groups, keyed_texts, schema_with_id, table, text_bytes
from brewlake.operators.graph import linked_components
from brewlake.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Shingles hashed at once, which bounds memory on very long texts.
BLOCK = 1 << 16
#: Variants shared by more fingerprints than this grow groups.
ALL_PAIRS_UP_TO = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.  Only A-Z are
    lower-cased; words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0."""
    clean = b" ".join(text.lower().split())
    if not clean:
        return 0
    gaps = np.flatnonzero(np.frombuffer(clean, np.uint8) == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.append(gaps, len(clean))
    width = min(shingle_words, len(starts))
    starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(clean[s:e], HASH_SEED) for s, e in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, print): a fingerprint for each row, NULL texts as
    empty."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("text_hash", text_hash(F.col("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(prints, pa.int64())],
                                             names=["doc_id", "text_hash", "print"])

    return texts.mapInArrow(run, schema_with_id(texts, "text_hash long, print long"))


def text_hash(text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def deletion_variants(value: Column, max_bits: int) -> Column:
    """The index keys of a fingerprint: each segment with one bit deleted,
    marked with the deleted bit's place."""
    edges = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(value, low)
        for bit in range(high - low):
            kept = ((1 << (high - low)) - 1) & ~(1 << bit)
            if high - low > 56:
                keys.append(F.xxhash64(segment.bitwiseAND(F.lit(kept - (1 << 64) if kept >> 63 else kept)), F.lit(bit)))
            else:
                keys.append(segment.bitwiseAND(F.lit(kept)).bitwiseXOR(F.lit((low + bit) << 56).cast("long")))
    return F.array(*keys)


def _close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked fingerprints among those with equal keys (sorted by key)."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    shared = np.repeat((sizes > 1) & (sizes <= ALL_PAIRS_UP_TO), sizes)
    few_keys, few = keys[shared], prints[shared]
    for step in range(1, ALL_PAIRS_UP_TO):
        if len(few) <= step:
            break
        near = (few_keys[step:] == few_keys[:-step]) & (np.bitwise_count(few[step:] ^ few[:-step]) <= max_bits)
        yield few[step:][near], few[:-step][near]
    for start, size in zip(starts[sizes > ALL_PAIRS_UP_TO], sizes[sizes > ALL_PAIRS_UP_TO]):
        left, reached = prints[start:start + size], []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            yield found, np.full(len(found), here)


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect every
    two that a chain of links of at most ``max_bits`` bits connects."""
    index = (prints.select("print").distinct()
             .select("print", F.explode(deletion_variants(F.col("print"), max_bits)).alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches, "key"):
            keys, values = group["key"].to_numpy(), group["print"].to_numpy().view(np.uint64)
            for a, b in _close_pairs(keys, values, max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (index.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, print, component_id): one row per input row.  A component
    holds all documents that chains of links connect; its id is the smallest
    doc_id in it.  Texts without words all have fingerprint 0 and link like
    any other; repeated ids keep a row each."""
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    roots = linked_components(linked_prints(prints, max_bits))
    classes = (prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
               .join(roots.select(F.col("node").alias("print"), "root"), "print", "left")
               .withColumn("root", F.coalesce("root", "print")))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = classes.join(smallest, "root").select("print", "component_id")
    return prints.join(by_print, "print").select("doc_id", "text_hash", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component, the one with
    the smallest id stays.  Rows of the component that repeat that id stay with
    it, and so do rows without an id if no row of their component has one.  Rows
    that share an id but not their text are judged one by one."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = (found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct())
    same = docs[id_col].eqNullSafe(dropped["dropped_id"]) & (text_hash(docs[text_col]) == dropped["dropped_hash"])
    return docs.join(dropped, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate
    component."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
