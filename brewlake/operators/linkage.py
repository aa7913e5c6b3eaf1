"""Recognising businesses that come back under a new id.

Pairs of an old and a new listing are compared field by field.  How much an
agreement says depends on the field and is learnt from the data: ``u``, how
often two listings agree by chance, follows from how common the values are, and
``m``, how often a business agrees with itself, from expectation maximisation
over the compared pairs.  A field that either side lacks says nothing.

Only listings of one city that share two traits are compared.  One alone can be
common, such as the website of a chain, and would bring together all pairs of
the listings that have it.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import unicode_trim
from brewlake.session import materialize

#: Fields that are compared, and those of which two bring listings together.
COMPARED = ["name", "phone", "website_url", "address_1", "postal_code", "place"]
BLOCKS = ["name", "phone", "website_url", "address_1", "place"]
ROUNDS = 50


def traits(listings: DataFrame) -> DataFrame:
    """(id, city, one column per compared field): trimmed text in lower case,
    NULL where nothing is left.  ``place`` holds both coordinates."""
    tidy = lambda c: F.nullif(F.lower(unicode_trim(c)), F.lit(""))
    fields = {f: tidy(F.col(f)) for f in COMPARED if f != "place"}
    fields["place"] = tidy(F.concat("longitude", F.lit(" "), "latitude"))
    return listings.select("id", F.coalesce(tidy(F.col("city")), F.lit("")).alias("city"), *[v.alias(k) for k, v in fields.items()])


def compared_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """(old_id, new_id, one column per field): 1 where both agree, 0 where they
    differ, NULL where one has no value."""
    def blocks(side: DataFrame, name: str) -> DataFrame:
        keys = F.array_compact(F.array(*[
            F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.lit(f"{a} {b}").alias("traits"), F.col(a).alias("one"), F.col(b).alias("other"), "city"))
            for a, b in combinations(BLOCKS, 2)]))
        return side.select(F.struct("id", *COMPARED).alias(name), F.explode(keys).alias("key"))

    agree = [(F.col(f"old.{f}") == F.col(f"new.{f}")).cast("int").alias(f) for f in COMPARED]
    return (blocks(old, "old").join(blocks(new, "new"), "key")
            .select(F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"), *agree).distinct())


def chance_agreement(old: DataFrame, new: DataFrame) -> dict[str, float]:
    """How often a field of an old and a new listing agrees by chance."""
    count = lambda df, f, name: df.where(F.col(f).isNotNull()).groupBy(f).agg(F.count(F.lit(1)).alias(name))
    total = lambda df, f: F.lit(float(max(1, df[f])))
    sizes = [side.agg(*[F.count(f).alias(f) for f in COMPARED]).first() for side in (old, new)]
    sums = [count(old, f, "a").join(count(new, f, "b"), f).agg(
        F.lit(f).alias("field"), (F.sum(F.col("a").cast("double") * F.col("b")) / total(sizes[0], f) / total(sizes[1], f)).alias("u")) for f in COMPARED]
    return {r.field: r.u or 0.0 for r in reduce(DataFrame.unionByName, sums).collect()}


def match_weights(patterns: list[tuple[tuple, int]], chance: dict[str, float]) -> tuple[float, np.ndarray, np.ndarray]:
    """(share of matches, m, u) from how often each pattern of agreement
    occurs.  There are at most three answers per field, so patterns are few."""
    answers = np.array([[np.nan if a is None else a for a in p] for p, _ in patterns], float)
    n = np.array([k for _, k in patterns], float)
    known, yes = ~np.isnan(answers), answers == 1
    u = np.clip([chance[f] for f in COMPARED], 1e-9, 0.5)
    share, m = 0.5, np.full(len(COMPARED), 0.9)
    for _ in range(ROUNDS):
        p = match_probability(answers, share, m, u)
        share = np.clip((n * p).sum() / n.sum(), 1e-6, 1 - 1e-6)
        weight = (n * p)[:, None] * known
        m = np.clip(((weight * yes).sum(axis=0) + 0.9) / (weight.sum(axis=0) + 1), 0.01, 0.999)
    return share, m, u


def match_probability(answers: np.ndarray, share: float, m: np.ndarray, u: np.ndarray) -> np.ndarray:
    ratio = np.where(np.isnan(answers), 0, np.where(answers == 1, np.log(m / u), np.log((1 - m) / (1 - u)))).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(ratio + np.log(share / (1 - share)), -500, 500)))


def relisted(old: DataFrame, new: DataFrame, least: float = 0.5) -> DataFrame:
    """(old_id, new_id, probability): listings of ``old`` and ``new`` that are
    the same business, each in one pair at most.  Ids only name the rows; a
    pair is kept if each side is the other's most probable partner and its
    probability is at least ``least``."""
    old, new = materialize(traits(old)), materialize(traits(new))
    pairs = materialize(compared_pairs(old, new))
    patterns = [(tuple(r[f] for f in COMPARED), r["count"]) for r in pairs.groupBy(*COMPARED).count().collect()]
    if not patterns:
        return pairs.select("old_id", "new_id", F.lit(0.0).alias("probability"))
    share, m, u = match_weights(patterns, chance_agreement(old, new))

    def weight(f: str, i: int) -> Column:
        return F.when(F.col(f) == 1, float(np.log(m[i] / u[i]))).when(F.col(f) == 0, float(np.log((1 - m[i]) / (1 - u[i])))).otherwise(0.0)

    total = reduce(Column.__add__, [weight(f, i) for i, f in enumerate(COMPARED)], F.lit(float(np.log(share / (1 - share)))))
    # Equal weights are told apart by a number that both sides see.
    rated = materialize(pairs.select("old_id", "new_id", F.struct(total.alias("weight"), F.xxhash64("old_id", "new_id").alias("tie")).alias("rank")))
    best = lambda side: rated.groupBy(side).agg(F.max("rank").alias("rank"))
    return (rated.join(best("old_id"), ["old_id", "rank"]).join(best("new_id"), ["new_id", "rank"])
            .select("old_id", "new_id", (1 / (1 + F.exp(-F.col("rank.weight")))).alias("probability")).where(F.col("probability") >= least))


def linkage_quality(found: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """One row (pairs, precision, recall) for found pairs, given all true ones
    as (old_id, new_id)."""
    right = found.join(true_pairs, ["old_id", "new_id"], "left_semi").count()
    n, all_true = found.count(), true_pairs.count()
    return found.sparkSession.createDataFrame([(n, right / n if n else None, right / all_true if all_true else None)], "pairs long, precision double, recall double")
