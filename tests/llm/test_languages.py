"""Language identification, judged on texts that training has not seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlake.llm import languages

# Made-up languages: words from different syllables.
SYLLABLES = {"aa": "ka lo mi ru te vo", "bb": "sch ein ung der och ige", "cc": "ção nha lhe dos uma ião", "dd": "ska å jeg ikke og der"}


def text(lang, seed, words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words))


@pytest.mark.parametrize("number", [2, 3, 4, 5, 6, 40, 200])
def test_codewords_are_apart(number):
    code = languages.codewords(number).astype(int)
    apart = (code.shape[1] - code @ code.T) / 2 + code.shape[1] * np.eye(number)
    assert np.abs(code).min() == 1 and (np.abs(code.sum(axis=0)) < number).all()
    assert apart.min() >= {2: 1, 3: 2}.get(number, 4)


def test_a_wrong_bit_does_not_change_the_language():
    code = languages.codewords(4).astype(int)
    for row in range(4):
        for bit in range(code.shape[1]):
            answer = code[row] * np.where(np.arange(code.shape[1]) == bit, -1, 1)
            assert np.logaddexp(0, -code * answer).sum(axis=1).argmin() == row


def test_held_out_texts(spark):
    rows = [(i, text(lang, i), lang) for i in range(150) for lang in SYLLABLES]
    # Rows that can't be learnt from, and a repeated one.
    rows += [(1, None, "aa"), (2, text("aa", 0), None), (None, "", "bb"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 100 OR doc_id IS NULL"))
    assert model.languages == sorted(SYLLABLES)
    found = docs.select("doc_id", "lang", "text", languages.identify(spark, model, F.col("text")).alias("f")).where("doc_id >= 100").collect()
    assert len(found) == 200 and sum(r.f.lang_pred == r.lang for r in found) >= 196
    assert all(0 <= r.f.score <= 1 for r in found)


def test_odd_texts_and_few_languages(spark):
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "12 + 3", "é", text("aa", 1, 300_000)])], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, text(lang, i), lang) for i in range(9) for lang in ("aa", "bb")], "doc_id long, text string, lang string")
    predict = lambda rows: [tuple(r.f) for r in odd.select("doc_id", languages.identify(spark, languages.train(rows), F.col("text")).alias("f")).orderBy("doc_id").collect()]
    two = predict(labelled)
    assert two[:3] == [("und", 0.0, True)] * 3 and two[3][0] in ("aa", "bb") and two[4][0] == "aa"
    assert [p[0] for p in predict(labelled.where("lang = 'bb'"))] == ["und"] * 3 + ["bb"] * 2
    assert predict(labelled.limit(0)) == [("und", 0.0, True)] * 5
