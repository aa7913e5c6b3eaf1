"""Graph, geo and model jobs against brute-force versions on small rows."""

import itertools
import math

from pyspark.sql import functions as F

from brewlake.operators import classify as C
from brewlake.operators import geo as G
from brewlake.operators import graph


def test_components_match_brute_force(spark):
    # Made-up ids and contact values.
    rows = [("a", "555 1", None), ("b", " 555 1 ", "HTTP://X.TEST"), ("c", None, "http://x.test "),
            ("d", "777", None), ("e", "", ""), ("f", "777", None), ("g", None, None), ("h", "888", None)]
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = {r.id: (r.group_id, r.group_size)
           for r in graph.groups(graph.connected_components(graph.link_keys(df))).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "f": ("d", 2)}


def _haversine(a, b, r=6371.0088):
    (la1, lo1), (la2, lo2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_matches_brute_force(spark):
    pts = [("p0", 10.0, 20.0), ("p1", 10.0, 20.0), ("p2", 10.001, 20.0), ("p3", -45.0, 170.0),
           ("p4", -45.0, -179.99), ("p5", 89.9, 0.0), ("p6", 89.9, 180.0), ("p7", 0.5, 0.5),
           ("p8", 51.5, -0.12), ("p9", 51.5001, -0.1201)]
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {r.id: (r.nearest_id, r.distance_km) for r in G.nearest_ids(df).collect()}
    for pid, lat, lon in pts:
        best = min(((_haversine((lat, lon), (b[1], b[2])), b[0]) for b in pts if b[0] != pid))
        assert got[pid][0] == best[1], (pid, got[pid], best)
        assert math.isclose(got[pid][1], best[0], abs_tol=1e-6)


def test_type_model_beats_majority_on_held_out_names(spark):
    # Made-up names whose words hint at the type.
    words = {"brewpub": "Pub Kitchen", "micro": "Brewing Company", "nano": "Nano Brew",
             "planning": "Brewing (in planning)", "closed": "Old Closed Works"}
    rows = [(f"id{i}", f"{a} {words[t]}", t)
            for i, (a, t) in enumerate(itertools.product(
                ["Red", "Blue", "Iron", "Oak", "Fox", "Elm", "Sun", "Owl", "Bay", "Ash"] * 6, words))]
    df = C.labelled(spark.createDataFrame(rows, "id string, name string, brewery_type string"))
    train, test = df.where(~C.holdout_flag()), df.where(C.holdout_flag())
    assert test.count() > 0
    model = C.name_type_pipeline().fit(train)
    acc, majority = C.accuracy(model, test)
    assert acc >= majority + 0.05
    preds = C.predict_types(model, df.select("id", "name").withColumn("name", F.upper("name")))
    assert preds.count() == df.count()


def test_geo_clusters_cover_every_location(spark, sf001, tmp_path):
    from brewlake.plans import entities
    points = {r.id: (r.lat, r.lon) for r in entities.valid_points(entities.latest_snapshot(spark, sf001)).collect()}
    found = entities.brewery_geo_clusters(spark, sf001, k=6, out_root=str(tmp_path)).collect()
    assert {r.id for r in found} == set(points) and len(found) == len(points) and {r.cluster for r in found} == set(range(6))
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in found}
    nearest = 0
    for r in found:
        away = {c: _haversine(points[r.id], centre) for c, centre in centres.items()}
        assert abs(away[r.cluster] - r.distance_km) < 1e-3
        nearest += away[r.cluster] == min(away.values())
    # Regions are cut by means inside the globe, so a few border cases may differ.
    assert nearest > 0.9 * len(found)
