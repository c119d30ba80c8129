"""K-means customer segmentation on request count, budget and surface area."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import INTEGER, REQUESTS
from estate_analytics.functions.measures import count_rows
from estate_analytics.models.convergence import (
    ITERATION_LIMIT,
    FitFailed,
    require_convergence,
)
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table

FEATURES = ("requests", "budget", "surface")
# K-means can converge to a poor local optimum, so it restarts until unexplained variance is at most
# the first share and at least the second share of customers is closest to their own centroid.
MAX_UNEXPLAINED_SHARE = 0.4
MIN_SETTLED_SHARE = 0.95
# With fewer distinct points the quality thresholds may be unreachable, so the first fit is used.
_LEAST_POINTS_TO_JUDGE = 100
_START_LIMIT = 20
# Convergence tolerance: stop once no centroid moves by more than this many standard deviations.
_SETTLED_SHIFT = 0.005
# A smaller standard deviation is floating-point noise on a constant feature.
_LEAST_SPREAD = 1e-12


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    k: int = 6,
    max_unexplained: float = MAX_UNEXPLAINED_SHARE,
) -> DataFrame:
    """Cluster customers into ``k`` segments using requests with a positive budget and surface.

    Also writes ``segment_profiles`` with each segment's size and centroid, both standardised and
    as a typical request count, budget and surface. Raises ``FitFailed`` and writes nothing if no
    restart yields ``k`` non-empty segments that meet the variance and stability thresholds.
    """
    budget = F.col("max_budget")
    surface = F.col("min_surface")
    log_features = (
        read_table(spark, source, REQUESTS)
        .filter(F.col("customer_id").isNotNull() & (budget > 0) & (surface > 0))
        .groupBy("customer_id")
        .agg(
            count_rows("total_requests"),
            F.log(F.count("*")).alias("requests"),
            F.avg(F.log(budget)).alias("budget"),
            F.avg(F.log(surface)).alias("surface"),
        )
    )
    with ScratchDir(spark) as scratch:
        customers = scratch.keep(log_features)
        standardised = customers.withColumn("point", _standardise_features(customers))
        segmented = _assign_segments(standardised, k, max_unexplained)
        profiles = segmented.groupBy("segment").agg(
            count_rows("customers"),
            _centroid().alias("centre"),
            *[
                F.exp(F.avg(feature)).alias(f"typical_{feature}")
                for feature in FEATURES
            ],
        )
        tables = {
            "customer_segments": segmented.select(
                "customer_id", "total_requests", "segment"
            ),
            "segment_profiles": profiles,
        }
        return Warehouse.at(spark, output).replace_all(tables)["customer_segments"]


def _standardise_features(customers: DataFrame) -> Column:
    stat_exprs = [F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    stats = customers.agg(*stat_exprs).first()
    return F.array(
        *[
            (
                (F.col(name) - mean) / stddev
                if (stddev or 0) > _LEAST_SPREAD
                else F.lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        ]
    )


def _assign_segments(customers: DataFrame, k: int, max_unexplained: float) -> DataFrame:
    n_distinct_points = customers.select("point").distinct().count()
    if not n_distinct_points:
        return customers.withColumn("segment", F.lit(None).cast(INTEGER))
    features_df = customers.withColumn("features", array_to_vector(F.col("point")))
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=k,
        maxIter=ITERATION_LIMIT,
        tol=_SETTLED_SHIFT,
        solver="row",
        predictionCol="segment",
    )
    for seed in range(_START_LIMIT):
        model = kmeans.setSeed(seed).fit(features_df)
        require_convergence("k-means", model.summary.numIter, ITERATION_LIMIT)
        segmented = model.transform(features_df)
        if n_distinct_points < _LEAST_POINTS_TO_JUDGE or _is_acceptable_fit(
            segmented, k, max_unexplained
        ):
            return segmented
    raise FitFailed(
        f"none of {_START_LIMIT} starts gave {k} tight and settled segments"
    )


def _centroid() -> Column:
    return F.array(*[F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))])


def _is_acceptable_fit(segmented: DataFrame, k: int, max_unexplained: float) -> bool:
    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    centroids = dict(segmented.groupBy("segment").agg(_centroid()).collect())
    if len(centroids) < k:
        return False
    distances = F.array(
        *[squared_distance_to(centroids[segment]) for segment in range(k)]
    )
    assigned_distance = distances[F.col("segment")]
    unexplained_share, stable_share = segmented.agg(
        F.sum(assigned_distance) / F.sum(squared_distance_to([0.0] * len(FEATURES))),
        F.count_if(assigned_distance <= F.array_min(distances)) / F.count("*"),
    ).first()
    return unexplained_share <= max_unexplained and stable_share >= MIN_SETTLED_SHARE
