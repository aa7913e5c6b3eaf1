"""Toxicity scores from logistic regression trained by FTRL-proximal.

A text's features are which words, word pairs and pairs with one word between
occur in it, hashed into a fixed number of places.  Training visits the
labelled texts one by one; every weight has its own learning rate, which falls
with the gradients it has seen, and an L1 penalty keeps at zero what doesn't
help.  The few weights that remain are broadcast, and every task scores its
documents with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import table, text_bytes, word_hashes

#: Places for hashed features; a weight table has no more entries than this.
PLACES = 1 << 20
#: Labelled documents that training uses at most, chosen by a hash of the id.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 2.0, 1.0, 3.0, 0.5
#: Documents with this score or a higher one are called toxic.
THRESHOLD = 0.3
#: What a byte reads as: letters in lower case, digits and all non-ASCII
#: signs as they are, anything else as a space between words.
READ_AS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

def features(text: bytes) -> np.ndarray:
    """Places of a text's features, with repeats.  Place 0 is in every text
    and holds the bias."""
    words, _ = word_hashes(np.frombuffer(b" " + text.translate(READ_AS) + b" ", np.uint8))
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[2:]
    hashed = np.concatenate([words, pairs, skips]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
    return np.append((hashed % np.uint64(PLACES - 1)).astype(np.int64) + 1, 0)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that accumulated gradients z and their squares n mean."""
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))


def fit(rows: list[np.ndarray], labels: list[int]) -> np.ndarray:
    """A weight for each place, from texts' distinct features and labels."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)
    for epoch in range(EPOCHS):
        for at in np.random.default_rng(epoch).permutation(len(rows)):
            places = rows[at]
            weights = _weights(z[places], n[places])
            miss = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - labels[at]
            z[places] += miss - (np.sqrt(n[places] + miss * miss) - np.sqrt(n[places])) / RATE * weights
            n[places] += miss * miss
    return _weights(z, n)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict[int, float]:
    """The weights that are not zero, by place, learnt from rows with a text
    and a label 0 or 1.  Callers bound the rows (TRAINING_DOCUMENTS); one
    task holds their features.  Without rows there are no weights."""
    rows = labelled.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.col(label_col).cast("int").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, labels = [], []
        for batch in batches:
            places += [np.unique(features(t)).astype(np.int32) for t in text_bytes(batch["text"])]
            labels += batch["label"].to_pylist()
        if labels:
            weights = fit(places, labels)
            kept = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["place", "weight"])

    fitted = rows.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(run, "place long, weight double")
    return {row["place"]: row["weight"] for row in fitted.collect()}


def scorer(spark: SparkSession, weights: dict[int, float]) -> Callable[[Column], Column]:
    """A function of a text column that gives the probability that a text is
    toxic.  NULL reads as empty; a text without words gets the bias alone."""
    places = np.array(sorted(weights), np.int64)
    shared = spark.sparkContext.broadcast((places, np.array([weights[p] for p in places.tolist()])))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        by_place = np.zeros(PLACES)
        by_place[shared.value[0]] = shared.value[1]
        sums = []
        for text in text_bytes(texts):
            found = features(text)
            sums.append(by_place[np.unique(found[by_place[found] != 0])].sum())
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return score


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weights learnt from at most TRAINING_DOCUMENTS labelled documents that
    are not held out, the same ones in every run."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score below the threshold, unchanged."""
    score = scorer(docs.sparkSession, learn_from_labels(docs, labels))
    return docs.where(score(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = table(spark, data_dir, "documents")
    weights = learn_from_labels(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        scorer(spark, weights)(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
