"""Exact duplicates by content-defined chunk recipes.

Texts are compared after each run of ASCII white space is read as one space.
A text is cut into chunks where its content says so (after the end of a
sentence), so equal stretches give equal chunks wherever they stand.  Every
chunk gets an identifier: the hash of its content, verified by bringing the
different chunks with one hash together; if their contents differ, their rank
tells them apart.  A document is then its recipe, the ordered list of its
chunk identifiers, and two documents are equal when their recipes are.  Chunk
contents move once, after copies within a task are merged, and whole documents
never do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import keyed_texts, table
from brewlake.session import materialize

#: A chunk ends at the first sentence end after 1,024 characters, or at 8,192.
CHUNK = r"(?s).{1024,8190}?[.!?] |.{1,8192}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input
    row.  Of equal texts the smallest doc_id stays; rows that repeat it share
    its fate, and a row without an id stays only if its whole group has none.
    NULL equals the empty text."""
    texts = keyed_texts(docs, id_col, text_col).withColumn("text", normalised(F.col("text")))
    recipes = materialize(texts.select(
        "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: chunk_hash(c)).alias("recipe")))
    contents = (texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
                .groupBy(chunk_hash(F.col("chunk")).alias("hash"), "chunk").agg(F.count(F.lit(1)).alias("uses")))
    ambiguous = materialize(contents.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    if not ambiguous.isEmpty():
        recipes = _verified_recipes(texts, recipes, contents, ambiguous, chunk_hash)
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _verified_recipes(texts: DataFrame, recipes: DataFrame, contents: DataFrame, ambiguous: DataFrame,
                      chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Recipes in which chunks that share a hash but not their content have
    their rank beside the hash.  Only texts with such a chunk are read
    again."""
    ranked = (contents.join(ambiguous, "hash").select(
        "hash", "chunk", F.row_number().over(Window.partitionBy("hash").orderBy("chunk")).cast("long").alias("rank")))
    placed = (texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
                           F.posexplode(chunks(F.col("text"))).alias("at", "chunk"))
              .distinct().withColumn("hash", chunk_hash(F.col("chunk"))).join(ranked, ["hash", "chunk"]))
    ranks = (placed.groupBy("doc_id", "text_sha256")
             .agg(F.array_sort(F.collect_list(F.struct("at", "rank"))).alias("ranks")))
    again = ranks.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), "ranks")
    same = recipes["doc_id"].eqNullSafe(F.col("_id")) & (recipes["text_sha256"] == F.col("_sha"))
    return (recipes.join(again, same, "left").select("doc_id", "text_sha256", F.concat(
        "recipe", F.coalesce(F.flatten(F.transform("ranks", lambda r: F.array(r["at"].cast("long"), r["rank"]))),
                             F.array().cast("array<long>"))).alias("recipe")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.  Rows that share an id
    but not their text are judged one by one."""
    dropped = (exact_duplicates(docs, id_col, text_col).where(~F.col("kept"))
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha256")).distinct())
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    same = (docs[id_col].eqNullSafe(dropped["dropped_id"])
            & (F.sha2(normalised(text).cast("binary"), 256) == dropped["dropped_sha256"]))
    return docs.join(dropped, same, "left_anti")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(table(spark, data_dir, "documents"))
