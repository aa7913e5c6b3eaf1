"""Language identification with error-correcting output codes.

Every language has a codeword, a row of bits, and any two codewords differ in
several places.  For each bit a binary classifier over letter n-grams says on
which side of it a text lies and how surely.  A text gets the language whose
codeword these answers contradict least, each contradiction weighted by the
logistic loss of the answer.  A single wrong answer does not change the result,
and a text that two codewords fit about equally well is flagged as ambiguous.

The classifiers learn from a bounded sample of labelled texts and are small, so
every task holds them all and reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import table, text_bytes

#: Places for hashed n-grams of up to this many bytes.
PLACES, LONGEST_GRAM = 1 << 14, 4
#: Labelled texts that training uses, about this many at most.
TRAINING_TEXTS = 8_000
EPOCHS, RATE = 4, 1.0
#: All ways to part this many languages in two make up the code; for more,
#: drawn bits do.
ALL_PARTINGS_UP_TO = 5
#: Below this lead over the next language, a text is ambiguous.
CLEAR_LEAD = 0.5
#: The answer for texts without letters.
UNDETERMINED = "und"
#: Bytes that are read at once of a long text.
BLOCK = 1 << 20
#: What a byte reads as: A-Z as a-z; digits, signs and white space as a space.
READ_AS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Model:
    """Languages, their codewords (+1 or -1 per bit) and the classifiers'
    weights (one column per bit; place 0 holds the bias)."""
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language.  No bit is the same for all.
    For many languages, the best of some drawn codes is taken, judged by how
    far its closest two rows are apart."""
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if languages <= ALL_PARTINGS_UP_TO:
        sides = [set(s) | {0} for size in range(languages - 1) for s in combinations(range(1, languages), size)]
        return np.array([[1 if row in side else -1 for side in sides] for row in range(languages)], np.int8)
    rng, bits = np.random.default_rng(0), 10 * int(np.ceil(np.log2(languages)))
    codes = [rng.permuted(np.tile(np.where(np.arange(languages) % 2, 1, -1)[:, None], bits), axis=0) for _ in range(50)]
    agreement = lambda code: (code @ code.T - 2 * bits * np.eye(languages)).max()
    return min(codes, key=agreement).astype(np.int8)


def gram_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of a text's n-grams: square roots of their shares, so
    that texts of all lengths weigh the same.  Place 0 is always there."""
    counts = np.zeros(PLACES, np.int64)
    for at in range(0, max(len(text), 1), BLOCK):
        data = READ_AS[np.frombuffer(b" " + text[at:at + BLOCK] + b" ", np.uint8)]
        # Several spaces in a row read as one.
        data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))].astype(np.uint32)
        gram = np.zeros(len(data), np.uint32)
        for size in range(1, LONGEST_GRAM + 1):
            gram = gram[:len(data) - size + 1] * np.uint32(256) + data[size - 1:]
            if size > 1:
                hashed = (gram ^ np.uint32(size)) * np.uint32(0x9E3779B1)
                counts += np.bincount(hashed >> np.uint32(18), minlength=PLACES)
    counts[0] = 0
    places = np.flatnonzero(counts)
    values = np.sqrt(counts[places] / max(counts.sum(), 1))
    return np.append(0, places), np.append(0.2, values)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray) -> np.ndarray:
    """Weights of one logistic classifier per bit.  Each weight's steps shrink
    with the gradients that it has seen."""
    weights, seen = np.zeros((PLACES, codes.shape[1])), np.full((PLACES, codes.shape[1]), 1e-8)
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(texts)):
            places, values = texts[i]
            answer = values @ weights[places]
            miss = -codes[i] / (1 + np.exp(np.clip(codes[i] * answer, -30, 30)))
            gradient = values[:, None] * miss
            seen[places] += gradient ** 2
            weights[places] -= RATE * gradient / np.sqrt(seen[places])
    return weights


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model of the languages in ``lang_col``, learnt from about
    TRAINING_TEXTS texts at most.  Each language gives the same number of them
    if it has so many, those with the smallest hash of their id.  Rows without
    an id, a text or a language are passed over, and rows that repeat an id
    count once."""
    rows = (labelled.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                            F.col(lang_col).cast("string").alias("lang"))
            .where(F.col("id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull()))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], codewords(0), np.zeros((PLACES, 1)))
    languages = sorted(counts)
    share = lambda name: min(1.0, max(1, TRAINING_TEXTS // len(counts)) / counts[name])
    bounds = labelled.sparkSession.createDataFrame([(name, int(share(name) * (1 << 40))) for name in languages], "lang string, bound long")
    # One row per language, so the texts that are not chosen don't move.
    texts = (rows.join(F.broadcast(bounds), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.col("bound"))
             .groupBy("id", "lang").agg(F.min("text").alias("text")))
    codes, number = codewords(len(languages)), {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sides = [], []
        for batch in batches:
            found += [gram_frequencies(t) for t in text_bytes(batch["text"])]
            sides += [codes[number[name]] for name in batch["lang"].to_pylist()]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([fit(found, np.array(sides)).astype(np.float32).tobytes()])], names=["weights"])

    fitted = texts.repartition(1).sortWithinPartitions("id", "text").mapInArrow(run, "weights binary").collect()
    if not fitted:
        return Model([], codewords(0), np.zeros((PLACES, 1)))
    return Model(languages, codes, np.frombuffer(fitted[0]["weights"], np.float32).reshape(PLACES, -1).astype(float))


def identify(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct (lang_pred, score, ambiguous) for each text.  ``score`` is the
    share that the chosen codeword has among all, from 0 to 1.  A text that is
    NULL or has no letter gets 'und' with score 0, and so does every text if
    the model knows no language."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def decode(texts: pa.Array) -> pa.Array:
        known = shared.value
        answers = np.array([values @ known.weights[places] for places, values in map(gram_frequencies, text_bytes(texts))])
        # Mean loss over the bits of each codeword.
        agreement = answers.reshape(len(texts), 1, -1) * known.codewords
        fit = -np.logaddexp(0, -agreement).mean(axis=2)
        share = np.exp((fit - fit.max(axis=1, keepdims=True)) * known.codewords.shape[1] / 2)
        share /= share.sum(axis=1, keepdims=True)
        best = fit.argmax(axis=1)
        others = np.sort(share, axis=1)[:, -2] if len(known.languages) > 1 else np.zeros(len(texts))
        top = share.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([known.languages[i] for i in best], pa.string()), pa.array(top, pa.float64()), pa.array(top - others < CLEAR_LEAD)],
            names=["lang_pred", "score", "ambiguous"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decode(text)).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, which training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as its text tells it, learnt from the
    documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous"))
