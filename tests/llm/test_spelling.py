"""Spelling variants against a comparison of all words with each other."""

import random

import numpy as np
import pytest

from brewlake.llm import spelling


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        if top and counts[top] >= 10 * counts[word]:
            form[word] = top
    rows = []
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def test_one_pass_over_sorted_lists_finds_every_pair():
    rng = random.Random(1)
    for _ in range(100):
        entries = sorted({(rng.randrange(3), "".join(rng.choice("abé") for _ in range(rng.randrange(6)))) for _ in range(60)})
        a, b = spelling.close_words(np.array([n for n, _ in entries]), [w for _, w in entries])
        want = [(i, j) for i, (n, v) in enumerate(entries) for j, (m, w) in enumerate(entries) if i < j and n == m and one_edit(v, w)]
        assert sorted(zip(a.tolist(), b.tolist())) == want


@pytest.mark.parametrize("listed", [5000, 4])
def test_vocabulary_in_long_and_short_lists(spark, monkeypatch, listed):
    rng, counts = random.Random(2), {}
    for _ in range(25):
        word = "".join(rng.choice("abcdeü") for _ in range(rng.randrange(7, 12)))
        counts[word] = rng.choice([2, 50, 50, 3000])
        for _ in range(12):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", "a", "x", word[at] * 2]) + word[at + 1:]
            if len(changed) >= 7:
                counts.setdefault(changed, rng.choice([2, 5, 300]))
    monkeypatch.setattr(spelling, "LISTED_TOGETHER", listed)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(words).collect())) == variants(counts)


def test_words_of_texts(spark):
    texts = ["Brewery BREWERY brewery's " * 10, "brewry? brewry! once1upon", "ÉCLAIRS éclairs Éclairs", None, "", "short words", "a" * 9000 + " " + "a" * 9000]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, word int, n int")
    found = {r.word: r.n for r in spelling.vocabulary(docs).collect()}
    assert found == {"brewery": 30, "Éclairs": 2, "a" * 9000: 2}
    assert {r.word: r.form for r in spelling.variants_in_texts(docs).collect()} == dict.fromkeys(found)
    assert spelling.variants_in_texts(docs.limit(0)).count() == 0
