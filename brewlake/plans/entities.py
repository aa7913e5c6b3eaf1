"""Jobs about breweries as entities: probable duplicates, nearest
neighbours, regional clusters and a type suggestion from the name."""

from __future__ import annotations

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.columns import unicode_trim
from brewlake.operators import classify as C
from brewlake.operators import geo as G
from brewlake.operators import graph
from brewlake.operators.history import dedup_by_id
from brewlake.operators.quality import coordinate_reason
from brewlake.operators.reports import DAY
from brewlake.session import materialize, run_folder
from brewlake.sources.tables import bronze_records


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest ingest date reduced to one row per id (latest landing,
    then greatest content).  The date filter reaches the Parquet scan."""
    bronze = bronze_records(spark, data_dir)
    last = bronze.agg(F.max("ingest_date")).first()[0]
    return dedup_by_id(bronze.where(F.col("ingest_date") == F.lit(last))
                       .withColumnRenamed("ingest_date", DAY))


def valid_points(rows: DataFrame) -> DataFrame:
    """(id, lat, lon) of rows whose coordinates are valid."""
    return (rows.where(coordinate_reason() == "valid")
            .select("id", unicode_trim(F.col("latitude")).cast("double").alias("lat"),
                    unicode_trim(F.col("longitude")).cast("double").alias("lon")))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that probably are one business: linked, across all snapshots, by
    a shared phone or website; one row per id in a group of two or more."""
    edges = materialize(graph.link_keys(bronze_records(spark, data_dir, ["id", "phone", "website_url"])))
    return graph.groups(graph.connected_components(edges))


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brewery of the latest snapshot with valid coordinates, the
    nearest other one (great-circle distance, km)."""
    return G.nearest_ids(materialize(valid_points(latest_snapshot(spark, data_dir))))


def brewery_geo_clusters(spark: SparkSession, data_dir: str, k: int = 12, seed: int = 7,
                         out_root: str | None = None) -> DataFrame:
    """k-means regions of the latest snapshot's valid locations, on unit
    vectors so distances follow the sphere.  Each id gets its region, the
    region centre and its distance to it.  The model is stored for reuse."""
    points = materialize(valid_points(latest_snapshot(spark, data_dir)))
    x, y, z = G.unit_vector(F.col("lat"), F.col("lon"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        points.withColumn("x", x).withColumn("y", y).withColumn("z", z))
    n = points.count()
    if n == 0:
        return spark.createDataFrame([], "id string, cluster int, center_lat double, "
                                         "center_lon double, distance_km double")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    root = out_root or run_folder(spark, "brewery_geo_clusters")
    model.write().save(f"{root}/model")
    centres = []
    for i, c in enumerate(model.clusterCenters()):
        norm = float((c[0] ** 2 + c[1] ** 2 + c[2] ** 2) ** 0.5) or 1.0
        lat = math.degrees(math.asin(max(-1.0, min(1.0, c[2] / norm))))
        lon = math.degrees(math.atan2(c[1], c[0]))
        centres.append((i, lat, lon))
    # One row per cluster (k rows), broadcast to the points.
    centre_df = F.broadcast(spark.createDataFrame(centres, "cluster int, center_lat double, center_lon double"))
    return (model.transform(vec).join(centre_df, "cluster")
            .select("id", "cluster", "center_lat", "center_lon",
                    G.haversine_km(F.col("lat"), F.col("lon"), F.col("center_lat"),
                                   F.col("center_lon"), G.EARTH_RADIUS_KM).alias("distance_km")))


def brewery_type_from_name(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Learn brewery type from the name on four fifths of the labelled ids
    of the latest snapshot, report accuracy on the held-out fifth against
    always guessing the most common type, store the model, and suggest a
    type for every id."""
    rows = materialize(C.labelled(latest_snapshot(spark, data_dir)).select("id", "name", "label_type"))
    known = rows.where(F.col("label_type").isNotNull())
    train = known.where(~C.holdout_flag())
    test = known.where(C.holdout_flag())
    model = C.name_type_pipeline().fit(train)
    acc, majority = C.accuracy(model, test)
    root = out_root or run_folder(spark, "brewery_type_from_name")
    model.write().save(f"{root}/model")
    report = json.dumps({"holdout_accuracy": acc, "majority_accuracy": majority})
    spark.createDataFrame([(report,)], "metrics string").write.text(f"{root}/metrics")
    return C.predict_types(model, rows)
