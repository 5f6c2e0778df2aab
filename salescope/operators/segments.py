"""Groups of users with similar shopping behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("logs", "purchases", "merchants", "days")
SEGMENTS = 5
# Clustering starts from several random choices; the closest groups win.
STARTS = 6
# More different positions than this are clustered by cells of this width, in standard deviations.
MANY_POSITIONS = 50_000
CELL_WIDTH = 0.1
# Fewer cells than this would be too coarse.
FEWEST_CELLS = 1000


def positions(users: DataFrame) -> DataFrame:
    """Adds ``position``: the logarithm of each measure, scaled to mean 0 and standard deviation 1."""
    logs = {name: F.log1p(F.col(name).cast("double")) for name in MEASURES}
    stats = users.agg(*(f(logs[name]).alias(f"{part}_{name}") for name in MEASURES for part, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    scaled = {}
    for name in MEASURES:
        spread = stats[f"spread_{name}"] or 0.0
        # Rounding leaves a tiny spread where all values are equal.
        scaled[f"_{name}"] = (logs[name] - stats[f"mean_{name}"]) / spread if spread > 1e-9 else F.lit(0.0)
    return VectorAssembler(inputCols=list(scaled), outputCol="position").transform(users.withColumns(scaled)).drop(*scaled)


def in_cells(points: DataFrame) -> DataFrame:
    """Points that lie close together as one: their mean position, which weighs as much as all their users."""
    places = vector_to_array("position")
    cell = [F.floor(places[i] / CELL_WIDTH).alias(f"_{name}") for i, name in enumerate(MEASURES)]
    means = [(F.sum(places[i] * F.col("users")) / F.sum("users")).alias(name) for i, name in enumerate(MEASURES)]
    cells = points.groupBy(*cell).agg(*means, F.sum("users").alias("users"))
    return VectorAssembler(inputCols=list(MEASURES), outputCol="position").transform(cells).select("position", "users")


def _model(points: DataFrame, found: int, segments: int) -> KMeansModel:
    """Clusters the ``found`` points. Every step reads them all again, so very many are put into cells first."""
    if found <= MANY_POSITIONS:
        return _closest(points, segments)
    cells = in_cells(points).persist()
    try:
        count = cells.count()
        return _closest(cells.coalesce(-(-count // MANY_POSITIONS)) if count >= FEWEST_CELLS else points, segments)
    finally:
        cells.unpersist()


def _closest(points: DataFrame, segments: int) -> KMeansModel:
    best = None
    for seed in range(STARTS):
        model = KMeans(k=segments, seed=seed, initMode="random", maxIter=100, tol=1e-6, featuresCol="position", weightCol="users", predictionCol="segment").fit(points)
        empty = sum(size == 0 for size in model.summary.clusterSizes) + segments - len(model.summary.clusterSizes)
        rank = (empty, model.summary.trainingCost)
        if best is None or rank < best[0]:
            best = rank, model
    return best[1]


def segmented_users(users: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``users(user_id, logs, purchases, merchants, days)`` with their ``segment``, from 0.

    Users with equal measures share a segment: they are clustered as one point that weighs
    as much as they are many, so the clustering works on far fewer rows than there are users.
    """
    placed = positions(users)
    points = placed.groupBy(*MEASURES).agg(F.first("position").alias("position"), F.count(F.lit(1)).cast("double").alias("users")).persist()
    try:
        found = points.count()
        if found < 2:
            return users.select("user_id", F.lit(0).alias("segment"), *MEASURES)
        model = _model(points, found, min(segments, found))
    finally:
        points.unpersist()
    return model.transform(placed).select("user_id", "segment", *MEASURES)
