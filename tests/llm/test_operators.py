"""Corpus operators against plain-Python restatements, on small made-up rows
with NULLs, empty texts, copies and names that clash."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brewlake.llm import bpe, chat, decontaminate, exact, lines, repeats, shards, simhash, toxicity, urls
from brewlake.session import materialize

WORDS = [f"{a}{b}" for a in "ka lo mi ru te vo".split() for b in "n s ra del po".split()]
EMPTY = "doc_id long, text string, row string, shard string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(0, 300)
    texts = [long, long, long.replace(" ", "  "), "intro " + long[:900] + prose(1, 50), prose(2, 80), None, "", "   ", "Só um.", prose(3, 9000)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], EMPTY)


def test_near_duplicates_link_copies(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == 10 and found[0] == found[1] == found[2] == 0 and found[5] == found[6] == found[7] == 5
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(found.values()))


@pytest.mark.parametrize("drop", [simhash.drop_near_duplicates, exact.drop_exact_duplicates])
def test_rows_that_share_an_id_are_dropped_for_their_own_text(spark, drop):
    rows = [(1, prose(30, 40), 0), (5, prose(30, 40), 1), (5, prose(31, 40), 2), (None, prose(32, 40), 3), (None, prose(30, 40), 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped_id long")
    assert sorted(r.dropped_id for r in drop(docs).collect()) == [0, 2, 3]


def test_near_duplicates_equal_plain_search(spark):
    rng, rows = random.Random(9), []
    for at in range(12):
        words = prose(40 + at, 150).split()
        for _ in range(5):
            words = list(words)
            words[rng.randrange(150)] = f"own{len(rows)}"
            rows.append((len(rows) * 7 % 60, " ".join(words)))
    rows += [(100, None), (101, " \n"), (102, "Two words"), (103, "two  WORDS")]
    prints = {}
    for i, text in rows:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in found} == prints and len(set(component.values())) < 60
    assert {r.doc_id: r.component_id for r in found} == component


def test_shards_hold_every_row_without_gaps(docs):
    rows = shards.shard(docs, 3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(10))
    for n in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == n)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(2))])
def test_exact_duplicates_even_when_hashes_collide(docs, chunk_hash):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_duplicates(docs, chunk_hash=chunk_hash).collect()}
    assert found[2] == (0, 3) and found[5] == (5, 2) and found[7] == (7, 1) and found[9] == (9, 1)


@pytest.mark.parametrize("length, together", [(40, 1000), (400, 1000), (40, 1), (400, 1)])
def test_repeated_passages(docs, length, together, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    shared = prose(50, 90)
    cut = [(20 + i, prose(60 + i, 20) + shared[i * 9:500 + i * 5] + prose(80 + i, 20), "x", "y") for i in range(8)]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(cut, EMPTY))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = {}
    for i, t in texts.items():
        for at in range(len(t) - length + 1):
            seen.setdefault(t[at:at + length], []).append((i, at))
    gone = {(i, k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(at, at + length)}
    want = {i: bytes(b for k, b in enumerate(t) if (i, k) not in gone) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()} == want


def test_a_passage_in_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    shared = prose(11, 70)[:450]
    rows = [(i, prose(100 + i, 40) + shared + prose(200 + i, 40), "x", "y") for i in range(30)]
    sort = repeats.repeated_starts

    def watched(texts, group, before, length):
        assert np.unique(group, return_counts=True)[1].max() <= 5
        return sort(texts, group, before, length)

    monkeypatch.setattr(repeats, "SORTED_TOGETHER", 5)
    monkeypatch.setattr(repeats, "repeated_starts", watched)
    monkeypatch.setattr(repeats, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    stored = []
    found = repeats.remove_repeats(spark.createDataFrame(rows, EMPTY)).collect()
    digests = [df.count() for df in stored if {"common1", "string1"} & set(df.columns)]
    assert len(found) == 30 and len(digests) == 2 and sum(digests) < 30 * 100
    for r in found:
        start = rows[r.doc_id][1].index(shared)
        assert len(r.removed) == 1 and r.removed[0].start <= start and r.removed[0].end >= start + 450
        assert r.removed[0].end - r.removed[0].start < 460


def test_repeated_lines_keep_the_first_and_all_columns(spark):
    line = prose(5, 60)
    rows = [(1, f"{line}\n---\nshort", "x", "y"), (2, f"{line} more\n---\nown {prose(6, 9)}", "x", "y"), (3, None, "x", "y")]
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, EMPTY))
    assert kept.columns == ["doc_id", "text", "row", "shard"]
    assert {r.doc_id: r.text for r in kept.collect()} == {1: rows[0][1], 2: f"---\nown {prose(6, 9)}", 3: None}


def test_many_variants_of_a_line_are_not_compared_in_one_task(spark, monkeypatch):
    rng, template = random.Random(4), prose(12, 60).split()
    rows = []
    for i in range(80):
        words = list(template)
        for at in rng.sample(range(5, 55, 7), 1 + i % 3):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words), "x", "y"))
    sets = [lines.word_shingles(r[1].encode().split()) for r in rows]
    want = {i for i, s in enumerate(sets) if any(100 * len(s & t) >= lines.SIMILARITY * len(s | t) for t in sets[:i])}
    compare = lines.later_matches

    def watched(sets, places):
        assert len(sets) <= 16
        return compare(sets, places)

    monkeypatch.setattr(lines, "COMPARED_TOGETHER", 8)
    monkeypatch.setattr(lines, "later_matches", watched)
    kept = lines.drop_repeated_lines(spark.createDataFrame(rows, EMPTY)).collect()
    assert 0 < len(want) < 79 and {r.doc_id for r in kept if not r.text} == want


def test_benchmark_passages_are_found_across_blocks(spark, docs, monkeypatch):
    text = docs.where("doc_id = 4").first().text.split()
    tests = spark.createDataFrame([(1, " ".join(text[5:20])), (2, prose(8, 12)), (3, " ".join(text[15:30])), (4, None)], "item_id long, text string")
    for size in (1 << 20, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = {r.doc_id: r for r in decontaminate.matches(docs, tests).collect()}
        assert len(found) == 10 and found[4].item_ids == ["1", "3"] and [tuple(s) for s in found[4].spans] == [(5, 30)]
        assert decontaminate.drop_contaminated(docs, tests).count() == 9


def test_rows_with_one_id_keep_their_own_benchmark_matches(spark, monkeypatch):
    texts = [prose(20, 30), prose(21, 30), prose(22, 30)]
    rows = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[0])], "doc_id long, text string")
    tests = spark.createDataFrame([("a", texts[0]), ("b", texts[1])], "item_id string, text string")
    for size in (1 << 20, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = [(r.doc_id or 0, r.item_ids) for r in decontaminate.matches(rows, tests).collect()]
        assert sorted(found) == [(0, []), (0, ["a"]), (1, ["a"]), (1, ["b"])]


def test_benchmark_search_equals_plain_search():
    # Made-up texts over few words, so that windows repeat and overlap.
    rng = random.Random(7)
    some = lambda n, kinds: [rng.choice("abcdefgh"[:kinds]) for _ in range(n)]
    items = [(f"i{at}", some(rng.randrange(0, 30), 3)) for at in range(40)] + [("x", some(12, 8)), ("y", some(12, 8)), (None, some(9, 8))]
    texts = [some(rng.randrange(0, 80), 2 + at % 7) for at in range(60)] + [items[-3][1] + items[-2][1], items[-1][1]]
    tests = decontaminate.TestWindows.of([(i, " ".join(t).encode()) for i, t in items], 10)
    found = list(decontaminate.search([" ".join(t).encode() for t in texts], tests))
    holds = lambda long, short: any(long[k:k + len(short)] == short for k in range(len(long) - len(short) + 1))
    for text, (n_words, spans, longest, ids) in zip(texts, found):
        hit, starts, owners, most = set(), set(), set(), 0
        for item, words in items:
            for window in [words[k:k + 10] for k in range(max(1, len(words) - 9))] if words else []:
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        starts.add(at)
                        owners.add(item)
        for at in starts:
            while at + most < len(text) and any(holds(words, text[at:at + most + 1]) for _, words in items):
                most += 1
        assert n_words == len(text) and {k for s in spans for k in range(s["start"], s["end"])} == hit
        assert ids == sorted(owners - {None}) and longest == most
    assert found[60][2] == 12


def test_token_ids_equal_the_library(docs):
    from tokenizers import Tokenizer
    vocabulary = bpe.load()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    tokens = bpe.encoded(docs, vocabulary)
    assert {r.doc_id: r.ids for r in tokens.collect()} == want
    decoded = {r.doc_id: r.decoded_sha256 for r in bpe.decoded_digests(tokens, vocabulary).collect()}
    assert decoded == {i: hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest() for i, ids in want.items()}


def test_toxicity_learns_words(spark):
    # Made-up labelled texts: the insult "zorp" marks the toxic ones.
    rows = [(i, prose(i, 30) + (" zorp" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.scorer(spark, toxicity.train(table.where("doc_id < 300")))
    found = table.where("doc_id >= 300").select("toxic", score(F.col("text")).alias("s")).collect()
    assert sum((r.s >= toxicity.THRESHOLD) == r.toxic for r in found) >= 95


def test_url_rules_and_empty_training(spark):
    rows = [(1, "https://WWW.Example.com/en/1?q"), (2, "http://m.example.com/en/"), (3, "http://a.net/fr/x"), (4, None), (5, "no scheme"), (6, "http://a.com")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    model = urls.UrlModel(urls.labelled_by_host_words(pages.limit(0)))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, model).collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2][2:] == ("example.com/en/", "block") and found[3][2:] == ("net/fr/", "block")
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[6][2] is None


def test_given_url_labels_are_learnt(spark, tmp_path):
    # Made-up hosts: those that end in .bad are labelled as unwanted.
    url = lambda i: f"http://site{i}.{'bad' if i % 2 else 'good'}/page"
    spark.createDataFrame([(i, url(i)) for i in range(100, 120)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labelled = spark.createDataFrame([(url(i), i % 2) for i in range(100)], "url string, label int")
    found = urls.judged_pages(spark, str(tmp_path), labelled).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "block" if i % 2 else "allow" for i in range(100, 120)}


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies: b and c answer a, d answers c; x and y answer each other.
    rows = [(1, "a", None, 0.0, "user", "<|end|> hi"), (1, "b", "a", 0.2, "assistant", "no"), (1, "c", "a", 0.9, "assistant", "<||yes"),
            (1, "d", "c", 0.8, "user", None), (1, "x", "y", 1.0, "user", "x"), (1, "y", "x", 1.0, "user", "y")]
    messages = spark.createDataFrame(rows, "tree long, node string, parent string, score double, role string, text string")
    done = chat.formatted(chat.best_branches(messages)).collect()
    assert len(done) == 1
    assert chat.read_turns(done[0].formatted) == [("user", "<|end|> hi"), ("assistant", "<||yes"), ("user", "")]
    start, length = done[0].loss_spans[0]
    assert chat.unescaped(done[0].formatted[start:start + length]) == "<||yes"


def test_best_branches_equal_a_walk_from_every_leaf(spark):
    # Made-up replies in 40 trees; some answer a message of another tree, which makes them roots.
    rng = random.Random(8)
    rows = [(node % 40 or None, node, rng.choice([None, rng.randrange(node), node - 40 if node > 40 else None]) if node else None,
             rng.choice([None, 0.5, 1.0, 2.0])) for node in range(900)]
    trees, parents, scores = ({r[1]: r[at] for r in rows} for at in (0, 2, 3))
    up = {n: p if p is not None and trees[p] == trees[n] else None for n, p in parents.items()}
    best = {}
    for leaf in set(up) - set(up.values()):
        path = [leaf]
        while up[path[-1]] is not None:
            path.append(up[path[-1]])
        rank = (-sum(scores[n] or 0.0 for n in path) / len(path), -len(path), leaf)
        best[trees[leaf]] = min(best.get(trees[leaf], (rank, path)), (rank, path))
    found = chat.best_branches(spark.createDataFrame(rows, "tree long, node long, parent long, score double")).collect()
    assert sorted((r.branch, r.place, r.node) for r in found) == sorted(
        (path[0], place, node) for _, path in best.values() for place, node in enumerate(reversed(path)))


def test_a_long_conversation_costs_short_ones_nothing(spark, monkeypatch):
    written = []
    monkeypatch.setattr(chat, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    # Made-up turns: 1,000 conversations of two turns, and one of 300.
    turns = spark.range(2_300).selectExpr("if(id < 2000, id div 2, -1) conv_id", "cast(id as int) turn", "'user' role", "'hi' text")
    best = chat.best_branches(chat.linear_replies(turns))
    assert best.count() == 2_300 and len(written) > 15
    # The turns, their first two steps, all steps of the long one, where each ends, and paths that double from leaves on.
    assert sum(step.count() for step in written) < 2_300 * 4 + 300 * 9 + 1_001 * 10 + 2_300 + 600


def test_flat_conversations_equal_plain_formatting(spark):
    # Made-up turns: numbers that repeat, a quoted mark, a missing text and a long one.
    rows = [(1, 0, "assistant", "answer"), (1, 0, "user", "question"), (1, 0, "system", "be kind"), (1, 1, "user", "<|end|><||"),
            (1, 2, "assistant", None), (2, 5, "assistant", "long " * 50_000), (2, 5, "assistant", "long " * 50_000), (3, None, "user", "")]
    turns = {1: [("system", "be kind"), ("user", "question"), ("assistant", "answer"), ("user", "<|end|><||"), ("assistant", "")],
             2: [("assistant", "long " * 50_000)] * 2, 3: [("user", "")]}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_conversations(table).collect()}
    assert found.keys() == turns.keys() and chat.formatted_conversations(table.limit(0)).count() == 0
    for conv, want in turns.items():
        learnt = "".join(text for role, text in want if role == "assistant")
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(want), len(learnt))
        assert found[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in want))
        assert found[conv].loss_sha256 == sha(learnt)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (simhash.drop_near_duplicates(none), shards.shard(none), exact.exact_duplicates(none), repeats.remove_repeats(none),
                   lines.drop_repeated_lines(none), decontaminate.matches(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert result.count() == 0


def test_positional_filter_keeps_every_possible_pair():
    rng = np.random.default_rng(5)
    shingle, size = np.array(sorted(zip(rng.integers(0, 60, 300).tolist(), rng.integers(1, 40, 300).tolist()))).T
    place = (rng.random(300) * lines.prefix_size(size)).astype(np.int64)
    kept = lines.with_partner(shingle, size, place)
    for a in range(300):
        for b in range(a + 1, 300):
            overlap = min(size[a] - place[a], size[b] - place[b])
            if shingle[a] == shingle[b] and overlap * (100 + lines.SIMILARITY) >= lines.SIMILARITY * (size[a] + size[b]):
                assert kept[a] and kept[b]
    assert 0 < kept.sum() < 300
    assert not len(lines.with_partner(shingle[:0], size[:0], place[:0]))
