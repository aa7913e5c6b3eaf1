"""Record linkage on made-up listings with gaps and twins."""

import random

from brewlake.operators.linkage import linkage_quality, relisted

SCHEMA = "id string, name string, phone string, website_url string, address_1 string, postal_code string, longitude string, latitude string, city string"


def test_planted_pairs_are_found(spark):
    rng = random.Random(3)
    listing = lambda i: [f"Brewery {rng.randrange(150)}", str(rng.randrange(10**9)), f"http://b{i}.example", f"{rng.randrange(900)} Main St",
                         str(rng.randrange(300)), str(rng.uniform(-180, 180)), str(rng.uniform(-90, 90)), rng.choice(["Qusa", "Iska", None])]
    rows = [listing(i) for i in range(600)]
    for i in range(0, 60, 2):  # Twins: two businesses with one phone and website.
        rows[i][1:3] = rows[i + 1][1:3]
        rows[i][7] = rows[i + 1][7]
    old = [(f"o{i}", *r) for i, r in enumerate(rows) if i % 3]
    new = []
    for i, r in enumerate(rows):
        if i % 3 < 2:
            r = [r[0].upper() + " ", *r[1:]]
            r[1 + i % 3] = None
            new.append((f"n{i}", *r))
    frames = [spark.createDataFrame(side, SCHEMA) for side in (old, new)]
    true_pairs = spark.createDataFrame([(f"o{i}", f"n{i}") for i in range(600) if i % 3 == 1], "old_id string, new_id string")
    found = relisted(*frames)
    quality = linkage_quality(found, true_pairs).first()
    assert quality.precision > 0.97 and quality.recall > 0.97
    pairs = found.collect()
    assert len({p.old_id for p in pairs}) == len({p.new_id for p in pairs}) == len(pairs) and all(0.5 <= p.probability <= 1 for p in pairs)


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([("a", *[None] * 8)], SCHEMA)
    assert relisted(empty, empty).count() == 0 and relisted(empty.limit(0), empty).count() == 0
