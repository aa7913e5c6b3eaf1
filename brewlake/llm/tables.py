"""Reading corpus tables, and helpers that every operator shares."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only (doc_id, text), so that other columns can't clash with names an
    operator uses inside.  A NULL text reads as the empty text."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def schema_with_id(df: DataFrame, rest: str, id_col: str = "doc_id") -> T.StructType:
    """A schema that starts with the id column as ``df`` has it."""
    return T.StructType([T.StructField(id_col, df.schema[id_col].dataType)]
                        + T.StructType.fromDDL(rest).fields)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, one at a time."""
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column)


def slices(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """Lists of consecutive texts of about ``size`` bytes in all."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def numbered_slices(pieces: Iterable[tuple[int, int, bytes]], size: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Slices of (row, offset, text) pieces, with the rows and offsets beside
    the texts."""
    places: list[tuple[int, int]] = []

    def noted() -> Iterator[bytes]:
        for row, offset, text in pieces:
            places.append((row, offset))
            yield text

    for part in slices(noted(), size):
        rows, offsets = np.array(places, np.int64).T
        places.clear()
        yield part, rows, offsets


@lru_cache(maxsize=4)
def hash_powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For polynomial hashes modulo 2**64: a number for each of the 256
    bytes, the powers of an odd base, and their inverses."""
    rng = np.random.default_rng(seed)
    base = int(rng.integers(1 << 40, 1 << 62)) * 2 + 1
    power = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)))
    return rng.integers(0, 1 << 64, 256, np.uint64), power(base), power(pow(base, -1, 1 << 64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every word: a run of bytes above the space.
    ``data`` starts and ends with a space or line end."""
    numbers, powers, inverses = hash_powers(1 << max(20, len(data).bit_length()), 0)
    in_word = data > 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(numbers[data] * powers[:len(data)])
    words = (sums[ends - 1] - sums[starts - 1]) * inverses[starts]
    return (words ^ words >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15), starts


def packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, doc_id, text_hash, packed) to bring documents together with what
    was found for them: ``row`` holds all columns but the text, and the text
    is compressed for the exchange (NULL stays NULL)."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(value.as_buffer()) if value.is_valid else None for value in texts], pa.binary())

    text = F.col(text_col).cast("string")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("doc_id"),
                       F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"), pack(text).alias("packed"))


def unpacked(column: pa.Array) -> Iterator[bytes]:
    """The texts of a packed column, NULL as empty."""
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(value.as_buffer()) if value.is_valid else b"" for value in column)


def with_found(packed: DataFrame, by_document: DataFrame, how: str) -> DataFrame:
    """Packed texts joined with rows of (doc_id, text_hash, ...)."""
    found = by_document.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    return packed.join(found, packed["doc_id"].eqNullSafe(F.col("_id")) & (packed["text_hash"] == F.col("_hash")), how)


def complete_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1000) -> Iterator[pa.Table]:
    """Regroup batches of a partition sorted by ``key`` so that each yielded
    table holds whole groups, about ``rows`` rows unless a group has more."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        keys = part[key].to_numpy()
        new = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and waiting[-1][key][-1].as_py() != keys[0]:
            new = np.append(0, new)
        at = 0
        for cut in new[np.append(new[1:] // rows != new[:-1] // rows, True)].tolist() if len(new) else []:
            yield pa.concat_tables([*waiting, part.slice(at, cut - at)]).combine_chunks()
            waiting, at = [], cut
        waiting.append(part.slice(at))
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()
