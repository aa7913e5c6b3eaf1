"""The corpus pipeline from raw documents to token ids.  All texts are made up;
the insult "zorp" marks the toxic ones."""

import os
import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "ka lo mi ru te vo".split() for b in "n s ra del po".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_from_raw_rows_to_token_ids(spark, tmp_path):
    from tokenizers import Tokenizer
    from brewlake.llm.bpe import VOCABULARY

    toxic = {i: prose(i, 30) + " zorp" for i in range(0, 400, 4)}
    clean = {i: prose(i, 30) for i in range(400) if i % 4}
    words = prose(900, 200).split()
    broken = lambda first: "\n".join(" ".join(words[max(at, 0):at + 10]) for at in range(first - 10, 200, 10) if at + 10 > 0)
    line, question = prose(1000, 40), prose(1001, 15)
    special = {
        500: f"{line}\nfirst {prose(1, 20)}", 501: f"{line}\nsecond {prose(2, 20)}",  # One line repeats.
        510: broken(10), 511: broken(5),  # A copy whose lines end elsewhere.
        520: f"{prose(3, 30)} {question} {prose(4, 30)}",  # Quotes a benchmark item.
        530: None, 531: "", 532: "  ",  # Nothing in them: one of these stays.
    }
    docs = toxic | clean | special
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", [(i, t, "xx", "made up", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, 1, int(i in toxic)) for i in (*toxic, *clean)], "doc_id long, quality int, toxic int")
    write("benchmark", [("q", question), (None, None)], "item_id string, text string")

    want = clean | {500: special[500], 501: special[501].split("\n")[1], 510: special[510], 530: None}
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: encode(t or "", add_special_tokens=False).ids for i, t in want.items()}
