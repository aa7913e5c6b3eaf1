"""Spelling variants: rare words that are one edit away from a frequent one.

The vocabulary is counted over all texts.  Of two words with one edit between
them, either the first or the second half is the same, so every word is filed
under both halves, and only words that share one are compared.  A list that is
still long is filed again under halves of what differs, until it is short or
has a single place left that may differ.

A list is sorted, and one pass over it finds the close words of all its members.
The edit-distance matrix between a member and the list's next word needs three
cells a row, since all others exceed one edit.  Rows belong to prefixes: words
next to each other in the list that share a prefix (their longest common prefix
is at least that long) share its row, and once a prefix is more than one edit
away from all prefixes of the member, the whole range of words behind it is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tables import complete_groups
from brewlake.session import materialize

#: Letters that make up words: A-Z, a-z and the Latin-1 range from U+00C0.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words with fewer letters or occurrences are left out.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of a close word that is this many times as frequent.
TIMES_AS_FREQUENT = 10
#: A list of more words than this is filed under finer keys first.
LISTED_TOGETHER = 5_000


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the words of all texts in lower case (A-Z only) with their
    number of occurrences.  NULL texts have none."""
    lower = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Only runs that are long enough leave the text.
    runs = F.regexp_extract_all(lower, F.lit(LETTERS.replace("+", f"{{{LEAST_LETTERS},}}")), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def filed_under_halves(entries: DataFrame) -> DataFrame:
    """Entries (word, n, shared, rest, size), each filed under both halves of
    its rest.  ``size`` or one more letters are in a rest; ``shared`` names all
    that the words of a list have in common."""
    rest, size = F.col("rest"), F.col("size")
    front = F.floor(size / 2).cast("int")
    ahead = F.struct(F.concat("shared", F.lit(">"), F.substring(rest, F.lit(1), front)).alias("shared"),
                     F.substring(rest, front + 1, F.length(rest)).alias("rest"), (size - front).alias("size"))
    behind = F.struct(F.concat("shared", F.lit("<"), F.right(rest, size - front)).alias("shared"),
                      F.substring(rest, F.lit(1), F.length(rest) - size + front).alias("rest"), front.alias("size"))
    return entries.select("word", "n", F.inline(F.array(ahead, behind)))


def lists_to_scan(words: DataFrame) -> DataFrame:
    """Vocabulary entries filed so that every two words with one edit between
    them are in a common list.  A pair's shorter word has as many letters as
    ``size`` says, so each word is filed for its own length and the next lower."""
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    entries = filed_under_halves(sized.select("word", "n", F.col("size").cast("string").alias("shared"), F.col("word").alias("rest"), "size"))
    short = None
    while True:
        entries = materialize(entries)
        long = (entries.where("size > 1").groupBy("shared").agg(F.count(F.lit(1)).alias("_listed"))
                .where(F.col("_listed") > LISTED_TOGETHER).select("shared"))
        long = materialize(long)
        # One row for at least LISTED_TOGETHER entries, so this stays small.
        done = entries.join(F.broadcast(long), "shared", "left_anti")
        short = done if short is None else short.unionByName(done)
        if long.isEmpty():
            return short
        entries = filed_under_halves(entries.join(F.broadcast(long), "shared", "left_semi"))


def close_words(lists: np.ndarray, rests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b), a < b, of entries of one list whose rests have exactly one
    edit between them.  Entries are sorted by list number and then by rest,
    with no rest twice in a list."""
    sizes = np.array([len(r) for r in rests], np.int32)
    begins = np.cumsum(sizes) - sizes
    # Letters of all rests; reading past an end gives a mark that equals none.
    letters = np.frombuffer("".join(rests).encode("utf-32-le"), np.int32)
    letters = np.append(letters, 0)

    def letter(entry: np.ndarray, place: np.ndarray | int, none: int) -> np.ndarray:
        inside = (place >= 0) & (place < sizes[entry])
        return np.where(inside, letters[np.where(inside, begins[entry] + place, -1)], none)

    every = np.arange(len(rests))
    new = np.append(True, lists[1:] != lists[:-1])[:len(rests)]
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    # One item per member and range of entries with a common prefix: the range,
    # and the matrix row of that prefix next to its diagonal.
    member, low, high = every, first[group], np.append(first[1:], len(rests))[group]
    left, middle, right = np.full(len(rests), 2, np.int8), np.zeros(len(rests), np.int8), np.ones(len(rests), np.int8)
    depth, found = 0, [np.empty((2, 0), np.int64)]
    while True:
        # Pairs count once, with the later word found from the earlier.
        within = (high > member + 1) & (np.minimum(np.minimum(left, middle), right) <= 1)
        member, low, high, left, middle, right = (x[within] for x in (member, low, high, left, middle, right))
        # A word that ends here is the first of its range.
        gap = sizes[member] - depth
        distance = np.select([gap == 0, gap == 1, gap == -1], [middle, right, left], 9)
        hit = (sizes[low] == depth) & (distance == 1) & (low > member)
        found.append(np.array([member[hit], low[hit]]))
        if not len(member):
            break
        # Cut each range where the next letter changes; ended words drop out.
        new[1:] |= letter(every[1:], depth, 0) != letter(every[:-1], depth, 0)
        cuts = np.flatnonzero(new)
        from_cut, to_cut = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
        parts = to_cut - from_cut
        item = np.repeat(np.arange(len(member)), parts)
        cut = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts) + from_cut[item]
        low, high = cuts[cut], np.append(cuts[1:], len(rests))[cut]
        longer = sizes[low] > depth
        item, low, high = item[longer], low[longer], high[longer]
        member, left, middle, right = member[item], left[item], middle[item], right[item]
        here = letter(low, depth, 0)
        differs = [(here != letter(member, depth + k, -1)).astype(np.int8) for k in (-1, 0, 1)]
        left = np.minimum(left + differs[0], middle + 1)
        middle = np.minimum(np.minimum(middle + differs[1], right + 1), left + 1)
        right = np.minimum(right + differs[2], middle + 1)
        depth += 1
    a, b = np.concatenate(found, axis=1)
    return a, b


def close_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of a vocabulary (word, n) with
    exactly one letter inserted, deleted or replaced, in both directions."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "shared", LISTED_TOGETHER):
            shared = rows["shared"].to_numpy()
            number = np.cumsum(np.append(False, shared[1:] != shared[:-1]))
            a, b = close_words(number, rows["rest"].to_pylist())
            if len(a):
                one, other = pa.array(np.append(a, b)), pa.array(np.append(b, a))
                word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
                yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)], names=["word", "near", "near_n"])

    return (lists_to_scan(words).select("shared", "rest", "word", "n").repartition("shared").sortWithinPartitions("shared", "rest")
            .mapInArrow(scan, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of a vocabulary
    (word, n), whose words are unique.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (the first in code-point order if several are), given that it is at
    least TIMES_AS_FREQUENT times as frequent as the word; else it is NULL.
    ``root`` is where following forms ends, the word itself if it has none."""
    words = materialize(words)
    # A pair can be in two lists; once dealt by word, it is seen twice at one place.
    near = (close_pairs(words).repartition("word").distinct().groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top")))
    frequent = -F.col("top.n") >= TIMES_AS_FREQUENT * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("top.n")).alias("form_n")))
    # Each step multiplies the frequency, so chains are short.
    step = found.where("form IS NOT NULL").select(F.col("word").alias("_at"), F.col("form").alias("_next"))
    roots = materialize(step.select(F.col("_at").alias("word"), F.col("_next").alias("root")))
    while not (further := materialize(roots.join(step, F.col("root") == F.col("_at")).select("word", F.col("_next").alias("_root")))).isEmpty():
        roots = materialize(roots.join(further, "word", "left").select("word", F.coalesce("_root", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The spelling variants among the words of all texts.  An empty table, or
    one without words that are long and frequent enough, gives no rows."""
    return spelling_variants(vocabulary(docs, text_col))
