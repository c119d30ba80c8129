"""Repeat-sales price index over listing prices (Bailey, Muth and Nourse, 1963)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.functions.measures import count_rows
from estate_analytics.functions.parsing import parse_date
from estate_analytics.models.convergence import ITERATION_LIMIT, FitFailed
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source

_RELATIVE_RESIDUAL = 1e-17


def repeat_price_index(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fit a quarterly price index from successive prices of the same listings.

    The first quarter is the base (100). Quarters not connected to it by a chain of price pairs get
    a null index. Spark aggregates the history to a count and a sum per pair of quarters, which are
    sufficient statistics for least squares. Only that table is collected and solved on the driver,
    and its size depends on the number of quarters rather than the data volume.
    """
    price_changes = LinkedTables(spark, source).price_changes
    quarter_pairs = Warehouse.at(spark, output).replace(
        "quarterly_moves", quarterly_moves(price_changes)
    )
    quarters = (
        quarter_pairs.select(
            F.explode(F.array("earlier", "later")).alias("quarter_start"), "pairs"
        )
        .groupBy("quarter_start")
        .agg(F.sum("pairs").alias("pairs"))
    )
    return quarters.join(
        spark.createDataFrame(fit_index(quarter_pairs.toArrow())),
        "quarter_start",
        "left",
    )


def quarterly_moves(price_changes: DataFrame) -> DataFrame:
    """Return the number of price pairs and their total log growth for each pair of quarters.

    Pairs within a single quarter are excluded, so only a listing's first and last price in each
    quarter are needed. Each window partition therefore has one row per quarter, regardless of how
    often the price changed.
    """
    change_date = parse_date("modification_date")
    sort_key = F.struct("modification_date", "mongo_id")
    listing_window = Window.partitionBy("property_id").orderBy("later")
    return (
        price_changes.filter(
            F.col("property_id").isNotNull()
            & (F.col("new_price") > 0)
            & change_date.isNotNull()
        )
        .groupBy("property_id", F.trunc(change_date, "quarter").alias("later"))
        .agg(
            F.log(F.min_by("new_price", sort_key)).alias("opening"),
            F.log(F.max_by("new_price", sort_key)).alias("closing"),
        )
        .select(
            F.lag("later").over(listing_window).alias("earlier"),
            "later",
            (F.col("opening") - F.lag("closing").over(listing_window)).alias("growth"),
        )
        .filter(F.col("earlier").isNotNull())
        .groupBy("earlier", "later")
        .agg(count_rows("pairs"), F.sum("growth").alias("growth"))
    )


def fit_index(quarter_pairs: pa.Table) -> pa.Table:
    """Fit the least-squares index for each quarter connected to the base quarter."""
    endpoints = np.stack(
        [quarter_pairs["earlier"].to_numpy(), quarter_pairs["later"].to_numpy()]
    )
    quarters = np.unique(endpoints)
    earlier, later = np.searchsorted(quarters, endpoints)
    is_base = np.arange(len(quarters)) == 0

    is_connected = is_base.copy()
    while (frontier := is_connected[earlier] != is_connected[later]).any():
        is_connected[earlier[frontier]] = is_connected[later[frontier]] = True

    pairs = quarter_pairs["pairs"].to_numpy()
    growth = quarter_pairs["growth"].to_numpy()
    log_levels = _solve_log_levels(
        earlier, later, pairs, growth, is_free=is_connected & ~is_base
    )
    return pa.table(
        {
            "quarter_start": pa.array(quarters[is_connected], pa.date32()),
            "price_index": pa.array(
                100 * np.exp(log_levels[is_connected]), pa.float64()
            ),
        }
    )


def _solve_log_levels(
    earlier: np.ndarray,
    later: np.ndarray,
    pairs: np.ndarray,
    growth: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations with the Jacobi-preconditioned conjugate gradient method.

    Quarters where ``is_free`` is false are fixed at zero. No dense matrix is built, so outlier
    dates centuries away add negligible cost.
    """
    n_quarters = len(is_free)

    def net_by_quarter(values: np.ndarray) -> np.ndarray:
        return np.bincount(later, values, n_quarters) - np.bincount(
            earlier, values, n_quarters
        )

    preconditioner = is_free / (
        np.bincount(later, pairs, n_quarters) + np.bincount(earlier, pairs, n_quarters)
    )
    log_levels = np.zeros(n_quarters)
    residual = net_by_quarter(growth)
    direction = preconditioner * residual
    error = residual @ direction
    tolerance = _RELATIVE_RESIDUAL**2 * error
    # Exact arithmetic needs at most one iteration per quarter, but skewed counts take many more.
    for _ in range(n_quarters * ITERATION_LIMIT + 1):
        if error <= tolerance:
            return log_levels
        if not np.isfinite(error):
            break
        delta = direction[later] - direction[earlier]
        step_size = error / (pairs @ delta**2)
        log_levels += step_size * direction
        residual -= step_size * net_by_quarter(pairs * delta)
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    raise FitFailed("the price index did not converge")
