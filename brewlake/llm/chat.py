"""Conversations for chat training from trees of replies.

Each message may name the message it answers.  Iterative self-joins find for
every leaf the way up to its root: each round doubles the distance that a
message looks up, so a thread of a thousand replies takes ten rounds.  Leaves
are ranked by their branch's mean score, and the best branches of a tree are
formatted, each as one conversation.

A conversation reads ``<|start|>role<|message|>text<|end|>`` per turn.  Inside
roles and texts every ``<|`` gets one more ``|``, so no text can imitate a
mark, and reading back removes it again.  ``loss_spans`` lists the (start,
length) of the assistant's texts in characters, the part to train on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.tables import schema_with_id
from brewlake.session import materialize

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every reply tree.

    ``messages`` has tree, node, parent, score and any more columns; node is
    unique and not NULL.  Returns them with ``branch`` (its leaf) and
    ``place`` (0 at the root).  Branches rank by mean score, then length, then
    leaf.  A message whose parent isn't in its tree is a root; messages that
    answer each other in a circle have no root and are left out.  A NULL
    score counts as 0."""
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    present = nodes.select(F.col("tree").alias("_tree"), F.col("node").alias("_node"))
    in_tree = (F.col("parent") == F.col("_node")) & F.col("tree").eqNullSafe(F.col("_tree"))
    # up: the message `steps` replies above; total: the scores passed so far;
    # moved: whether this round changed the row.
    look = materialize(nodes.join(present, in_tree, "left").select(
        "tree", "node", F.col("_node").alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved")))
    rounds, limit = [look], look.count().bit_length() + 1
    while len(rounds) <= limit and not (looking := look.where("up IS NOT NULL")).isEmpty():
        # Trees whose messages have all reached the root take no further part.
        deep = looking.select(F.col("tree").alias("_tree")).distinct()
        look = look.join(deep, F.col("tree").eqNullSafe(F.col("_tree")), "left_semi")
        above = look.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        look = materialize(look.join(above, "up", "left").select(
            "tree", "node", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("up").isNotNull().alias("moved")))
        rounds.append(look)
    rooted = materialize(reduce(DataFrame.unionAll, [step.where("up IS NULL AND moved").drop("up", "moved") for step in rounds]))
    answered = rounds[0].select(F.col("up").alias("node")).distinct()
    ranked = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "node")
    leaves = (rooted.join(answered, "node", "left_anti").withColumn("_rank", F.row_number().over(ranked))
              .where(F.col("_rank") <= per_tree))
    paths = leaves.select(F.col("node").alias("branch"), "node")
    # The longest steps come first, so each round about doubles the paths.
    for step in reversed(rounds):
        higher = paths.join(step.where("up IS NOT NULL").select("node", "up"), "node").select("branch", F.col("up").alias("node"))
        paths = materialize(paths.unionAll(higher))
    place = rooted.select("node", (F.col("steps") - 1).alias("place"))
    return messages.join(paths.join(place, "node"), "node")


def formatted(branches: DataFrame) -> DataFrame:
    """(tree, branch, formatted, loss_spans): one conversation per branch,
    from messages with tree, branch, place, role and text.  NULL texts and
    roles are empty."""
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    rows = branches.select("tree", "branch", "place", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    placed = rows.select("tree", "branch", F.struct("place", turn.alias("turn"), span.alias("span")).alias("item"))
    items = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return items.select("tree", "branch", F.array_join("items.turn", "").alias("formatted"),
                        F.array_compact("items.span").alias("loss_spans"))


def linear_replies(turns: DataFrame) -> DataFrame:
    """Flat conversations (conv_id, turn, role, text) as reply trees: each
    turn answers the one before.  Of turns with one number, the system's come
    first and the assistant's last, then text decides; rows without a number
    come first, and repeated rows stay.  The numbered turns are stored, as
    later steps read them several times."""
    rank = F.when(F.col("role") == "system", 0).when(F.col("role") == TRAINED_ROLE, 2).otherwise(1)
    order = Window.partitionBy("conv_id").orderBy("turn", rank, "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("number"))
    name = lambda number: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), number)
    return materialize(rows.select(
        F.col("conv_id").alias("tree"), name(F.col("number")).alias("node"),
        F.when(F.col("number") > 1, name(F.col("number") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, and digests of what reading it back
    gives: all turns, and the text under the loss mask."""
    done = formatted(best_branches(linear_replies(turns))).select(F.col("tree").alias("conv_id"), "formatted", "loss_spans")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                read = read_turns(text)
                learnt = "".join(unescaped(text[s["start"]:s["start"] + s["length"]]) for s in spans)
                rows.append({"n_turns": len(read), "turns_sha256": sha("".join(f"{r}\n{t}\n" for r, t in read)),
                             "loss_chars": len(learnt), "loss_sha256": sha(learnt), "formatted_chars": len(text)})
            if rows:
                columns = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns.columns], names=["conv_id", *columns.schema.names])

    return done.mapInArrow(run, schema_with_id(
        done, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long", "conv_id"))
