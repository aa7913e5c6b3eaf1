"""From raw documents to token ids for training.

The stages run in this order, each over all that the one before it kept:

1. documents that read as toxic go;
2. lines that repeat earlier lines of the corpus are cut out;
3. of near-duplicate documents one stays, which also leaves one of the
   documents that the stage before has emptied;
4. documents that quote a benchmark go;
5. the rest is encoded, and decoded again for a check.

Each result is written as Parquet to the shared checkpoint folder and read
from there by the next stage, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.llm import bpe, decontaminate, lines, simhash, toxicity
from brewlake.llm.tables import table
from brewlake.session import materialize


#: Documents that a task's Python process gets at a time.  Some are very long.
DOCUMENTS_AT_ONCE = 1_000


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)"""
    vocabulary = bpe.load()
    return bpe.decoded_digests(bpe.encoded(docs, vocabulary), vocabulary, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the last one's
    result."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
