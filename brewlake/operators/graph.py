"""Connected components, and their use on ids linked through shared keys.

Links are contracted into stars: each round joins every node's larger
neighbours to its smallest one, then does the same among the smaller
neighbours, so chains shorten to a root in a number of rounds that grows
with the logarithm of their length.  Each round is written to the shared
checkpoint folder, which keeps the lineage short and lets a lost executor's
work be redone from there.

Ids that share keys form a bipartite graph -- ids on one side, link keys (a
phone or a website) on the other -- which is never expanded into id pairs: a
key shared by a million listings has a million links, not a trillion pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import unicode_trim
from brewlake.session import materialize


def link_keys(bronze: DataFrame) -> DataFrame:
    """Distinct (id, key): phone trimmed, website trimmed and lower-cased;
    NULL or blank values link nothing."""
    phone = unicode_trim(F.col("phone"))
    web = F.lower(unicode_trim(F.col("website_url")))
    keys = F.array(F.when(phone != "", F.concat(F.lit("phone:"), phone)),
                   F.when(web != "", F.concat(F.lit("web:"), web)))
    return (bronze.select("id", F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def _state(stars: DataFrame) -> tuple:
    """A digest of a set of links, to see whether a round changed it."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def linked_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns a and b, of one
    type): root is the smallest node that links lead to.  A node linked to
    itself only is left out."""
    stars = materialize(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, _state(stars)
    while state != before:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(lowest.select("a", F.col("low").alias("b"))))
        stars = materialize(small.distinct())
        before, state = state, _state(stars)
    return stars.unionAll(stars.select(F.col("b").alias("a"), "b").distinct()).toDF("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id (text order) of the id's
    component; ids are those with at least one edge."""
    id_node = F.concat(F.lit("i"), F.col("id"))
    roots = linked_components(edges.select(id_node.alias("a"), F.concat(F.lit("k"), F.col("key")).alias("b")))
    ids = roots.where(F.col("node").startswith("i")).select(F.substring("node", 2, 2147483647).alias("id"), "root")
    return (ids.join(ids.groupBy("root").agg(F.min("id").alias("label")), "root").select("id", "label"))


def groups(labels: DataFrame, min_size: int = 2) -> DataFrame:
    """Ids of components with at least ``min_size`` ids."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= min_size)
            .select("id", F.col("label").alias("group_id"), "group_size"))
