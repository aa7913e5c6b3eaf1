"""Exact nearest neighbours and regional clusters on the sphere.

Points are unit vectors (x, y, z).  Nearest neighbours are found on a
ladder of 3-D grids from fine to coarse: at a level of cell width w, each
unresolved point is compared with the points of its 27 surrounding cells;
when the best candidate lies within chord distance w, no point outside
those cells can be closer, so the answer is exact and the point is done.
Dense places resolve at fine levels where a cell holds few points, so the
work per point stays small and no cell ever emits all pairs of a city.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import haversine_km

from brewlake.session import materialize

EARTH_RADIUS_KM = 6371.0088

# Cell widths, in chord units of the unit sphere: 2**-26 (about 10 cm)
# up to 4 (one cell holds the whole sphere), doubling per level.
LEVELS = list(range(26, -3, -1))
COARSEST = LEVELS[-1]

# The 27 cells of a 3x3x3 block around a cell.
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))

def unit_vector(lat: Column, lon: Column):
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)

def locations(points: DataFrame) -> DataFrame:
    """Distinct locations (lat, lon as doubles) with their number of ids and
    their two smallest ids (the only ids ever given as an answer), plus the
    unit vector.  Both are combinable aggregates, so a location holding a
    third of all points costs one row per task before the shuffle."""
    first = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_ids"),
                                             F.min("id").alias("min_id"))
    second = (points.join(first.select("lat", "lon", "min_id"), ["lat", "lon"])
              .where(F.col("id") != F.col("min_id"))
              .groupBy("lat", "lon").agg(F.min("id").alias("second_id")))
    loc = first.join(second, ["lat", "lon"], "left")
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return loc.withColumn("x", x).withColumn("y", y).withColumn("z", z)

def chord_of(km: str) -> Column:
    """The straight line, in radii, between points at a distance on the sphere."""
    return 2 * F.sin(F.col(km) / (2 * EARTH_RADIUS_KM))

def _width(level: Column) -> Column:
    return F.pow(F.lit(2.0), -level.cast("double"))

def _cell_at(level: Column, prefix: str = "", offset=(0, 0, 0)) -> Column:
    """A number that stands for a cell of a level.  Two cells may share one by
    chance, which only adds candidates."""
    w = _width(level)
    return F.xxhash64(level, *[F.floor(F.col(f"{prefix}{c}") / w).cast("long") + F.lit(offset[k])
                               for k, c in enumerate("xyz")])

def _all_levels(df: DataFrame, prefix: str = "") -> DataFrame:
    """Every row once per level, with its cell at that level."""
    return (df.withColumn("level", F.explode(F.array(*[F.lit(v) for v in LEVELS])))
            .withColumn("cell", _cell_at(F.col("level"), prefix)))

def nearest_locations(loc: DataFrame) -> DataFrame:
    """For every location, the nearest other location's smallest id and the
    distance: (lat, lon, nb_id, distance_km); equal distances pick the
    smaller id.

    Each location starts one level finer than the finest level at which its
    own cell holds another location (found with one aggregation over all
    levels), and moves one level coarser per round until the best candidate
    of its 27-cell block lies within the cell width."""
    cand = materialize(_all_levels(
        loc.select(F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                   F.col("min_id").alias("c_id"), F.col("x").alias("c_x"),
                   F.col("y").alias("c_y"), F.col("z").alias("c_z")), "c_").drop("c_x", "c_y", "c_z"))
    occupied = cand.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
    shared = (cand.join(occupied.where(F.col("_n") >= 2), "cell")
              .groupBy(F.col("c_lat").alias("lat"), F.col("c_lon").alias("lon"))
              .agg(F.max("level").alias("_own")))
    # A location alone in its cell at every level starts at the coarsest,
    # whose 27-cell block covers the whole sphere.
    start = (F.when(F.col("_own").isNull(), F.lit(COARSEST))
             .otherwise(F.least(F.col("_own") + 1, F.lit(LEVELS[0]))))
    todo = materialize(loc.select("lat", "lon", "x", "y", "z").join(shared, ["lat", "lon"], "left")
                       .withColumn("level", start).drop("_own"))
    found = []
    while levels := [r[0] for r in todo.select("level").distinct().collect()]:
        probe = todo.select("lat", "lon", "level", F.explode(F.array(*[
            _cell_at(F.col("level"), "", o) for o in _OFFSETS])).alias("cell"))
        pairs = (probe.join(cand.where(F.col("level").isin(levels)).drop("level"), "cell")
                 .where(~((F.col("c_lat") == F.col("lat")) & (F.col("c_lon") == F.col("lon")))))
        dist = haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"), EARTH_RADIUS_KM)
        best = (pairs.withColumn("_d", dist)
                .groupBy("lat", "lon", "level")
                .agg(F.min(F.struct("_d", "c_id")).alias("b"))
                .select("lat", "lon", "level", F.struct("b.*", chord_of("b._d").alias("_chord")).alias("b")))
        done = materialize(
            best.where((F.col("b._chord") <= _width(F.col("level"))) | (F.col("level") == COARSEST))
            .select("lat", "lon", F.col("b.c_id").alias("nb_id"), F.col("b._d").alias("distance_km")))
        found.append(done)
        # An unresolved location with a best candidate at chord c jumps to
        # the level whose cells are at least c wide: its block there holds
        # every location within c, so the next round resolves it.  One
        # without any candidate moves one level coarser.
        jump = F.floor(-F.log2(F.col("b._chord"))).cast("int")
        hint = best.select("lat", "lon", jump.alias("_jump"))
        todo = materialize(todo.join(done.select("lat", "lon"), ["lat", "lon"], "left_anti")
                           .where(F.col("level") > COARSEST)
                           .join(hint.drop("level") if "level" in hint.columns else hint,
                                 ["lat", "lon"], "left")
                           .withColumn("level", F.greatest(
                               F.lit(COARSEST),
                               F.least(F.col("level") - 1, F.coalesce("_jump", F.col("level") - 1))))
                           .drop("_jump"))
    if not found:
        return loc.sparkSession.createDataFrame(
            [], "lat double, lon double, nb_id string, distance_km double")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out

def nearest_ids(points: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_km) for points (id, lat, lon).  Ids sharing
    a location are each other's nearest at distance 0."""
    loc = materialize(locations(points))
    near = nearest_locations(loc)
    p = points.join(loc.select("lat", "lon", "n_ids", "min_id", "second_id"), ["lat", "lon"])
    shared = (p.where(F.col("n_ids") > 1)
              .select("id", F.when(F.col("id") == F.col("min_id"), F.col("second_id"))
                      .otherwise(F.col("min_id")).alias("nearest_id"),
                      F.lit(0.0).alias("distance_km")))
    alone = (p.where(F.col("n_ids") == 1).join(near, ["lat", "lon"])
             .select("id", F.col("nb_id").alias("nearest_id"), "distance_km"))
    return shared.unionByName(alone)
