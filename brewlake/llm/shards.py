"""Shards of near-equal size by histogram sort.

Every row has a place in one total order: a 62-bit key whose upper half is a
hash of the text and whose lower half is a hash of the id.  The boundaries
between shards are found before any row moves.  Each round counts the exact
bytes below many candidate boundaries, in one aggregation over the rows' keys
and sizes, and narrows the search to the stretch that holds the wanted size,
until a boundary is near enough or no better one exists.  Then the rows are
exchanged once.

Copies of a text lie next to each other in this order, so they share a shard,
unless a boundary within them is needed for the balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import table
from brewlake.session import materialize

SHARDS = 8
#: A boundary may miss its wanted size by this part of a shard.
TOLERANCE = 0.002
#: Candidate boundaries that a round counts in each stretch.
PROBES = 256
KEY_BITS = 62
#: Rows that one task numbers at a time.
ROWS_PER_PART = 10_000


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) and one for the row's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _half_key(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - KEY_BITS // 2)


def _in_range(low: int, high: int) -> Column:
    return (F.col("key") >= low) & (F.col("key") < high)


def splitters(sizes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins, for rows of
    (key, size).  At most ``shards * PROBES`` counts reach the driver in a
    round."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    best = {i: (total - w, 1 << KEY_BITS) if 2 * w > total else (w, 0) for i, w in enumerate(wanted)}
    search = {i: (0, 1 << KEY_BITS, 0) for i in range(len(wanted))}
    while search:
        stretches = sorted({(low, high) for low, high, _ in search.values()})
        step = {low: max(1, -(-(high - low) // PROBES)) for low, high in stretches}
        at = F.coalesce(*[F.when(_in_range(low, high), F.lit(low)) for low, high in stretches])
        probe = F.coalesce(*[F.when(_in_range(low, high), F.expr(f"(key - {low}L) div {step[low]}L")) for low, high in stretches])
        counts: dict[int, list] = {low: [] for low, _ in stretches}
        for row in (sizes.where(at.isNotNull()).groupBy(at.alias("low"), probe.alias("probe"))
                    .agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
                    .orderBy("low", "probe").collect()):
            counts[row["low"]].append(row)
        for i, (low, _, below) in list(search.items()):
            del search[i]
            for row in counts[low]:
                above = below + row["size"]
                for miss, key in ((abs(below - wanted[i]), row["first"]), (abs(above - wanted[i]), row["last"] + 1)):
                    best[i] = min(best[i], (miss, key))
                if above > wanted[i]:
                    if best[i][0] > tolerance * total / shards and row["first"] < row["last"]:
                        search[i] = (row["first"], row["last"] + 1, below)
                    break
                below = above
    return sorted(key for _, key in best.values())


def shard(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot``,
    the row's number within its shard, without gaps from 0.  Columns of those
    names are replaced.  Rows that are equal in id and text stay in one
    shard.  An empty table gives an empty table."""
    key = (F.shiftleft(_half_key(F.col(text_col)), KEY_BITS // 2)
           .bitwiseOR(_half_key(F.col(id_col).cast("string"))))
    sizes = materialize(docs.select(key.alias("key"), byte_size(F.col(text_col)).alias("size")))
    parts = 1 + sizes.count() // (shards * ROWS_PER_PART)
    bounds = splitters(sizes, shards, tolerance)

    def place(k: Column) -> list[Column]:
        number = sum((F.when(k >= b, 1).otherwise(0) for b in bounds), F.lit(0)).cast("int")
        return [number.alias("_shard"), F.pmod(k, F.lit(parts)).alias("_part")]

    by_shard = Window.partitionBy("_shard").orderBy("_part")
    offsets = (sizes.select(*place(F.col("key"))).groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_first", F.sum("n").over(by_shard) - F.col("n")).drop("n"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("_row"),
                       key.alias("_key"), *place(key))
    within = Window.partitionBy("_shard", "_part").orderBy("_key")
    return (rows.withColumn("_number", F.row_number().over(within)).join(offsets, ["_shard", "_part"])
            .select("_row.*", F.col("_shard").alias("shard"),
                    (F.col("_first") + F.col("_number") - 1).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder ``shard=N`` per shard, as Parquet."""
    sharded.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum, for
    shards of near-equal bytes."""
    text = F.col("text")
    return shard(table(spark, data_dir, "documents")).select(
        "doc_id", byte_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
