"""RFM (recency, frequency, monetary value) buyer segmentation using k-means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
    unix_date,
    xxhash64,
)

from changeflow.functions.rows import SUM_DECIMAL_TYPE, sum_or_zero
from changeflow.operators.reports import filter_sales
from changeflow.sources.scratch import materialize

Point = Sequence[float]

_AXES = ("recency", "frequency", "value")
# Fixed-point coordinates make sums exact in any order, which keeps results deterministic.
_COORDINATE_SCALE = 1_000_000
# K-means stops when at most this fraction of buyers changes cluster in an iteration.
_CONVERGENCE_THRESHOLD = 0.02


def buyer_segments(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's ``recency_days``, ``order_count``, ``spend`` and ``segment``.

    Buyers are clustered on the standardised logs of the three metrics. Buyers with equal metrics
    share a segment, and no segment is empty if there are enough buyers with distinct metrics.
    """
    totals = materialize(
        filter_sales(orders)
        .groupBy("user_id")
        .agg(
            F.max(unix_date(col("created_at").cast("date"))).alias("last_day"),
            count("*").alias("order_count"),
            sum_or_zero("total_amount").cast(SUM_DECIMAL_TYPE).alias("spend"),
        )
    )
    latest_day = totals.agg(F.max("last_day")).first()[0]
    recency = (lit(latest_day) - col("last_day")).cast("int").alias("recency_days")
    buyers = totals.select("user_id", recency, "order_count", "spend")
    if latest_day is None:
        return buyers.withColumn("segment", lit(0))
    points = materialize(_with_coordinates(buyers))
    segment = _nearest(_fit_centroids(points, num_segments))["segment"]
    return points.select(*buyers.columns, segment.alias("segment"))


def _with_coordinates(buyers: DataFrame) -> DataFrame:
    metrics = (col("recency_days"), col("order_count"), greatest("spend", lit(0)))
    logs = [log1p(metric) for metric in metrics]
    moments = [
        struct(F.round(avg(log), 6), F.round(stddev_pop(log), 6)) for log in logs
    ]
    coordinates = [
        rint((log - mean) / stddev * _COORDINATE_SCALE) if stddev else lit(0)
        for log, (mean, stddev) in zip(logs, buyers.agg(*moments).first())
    ]
    return buyers.withColumns(
        {axis: coord.cast("bigint") for axis, coord in zip(_AXES, coordinates)}
    )


def _nearest(centroids: Sequence[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``segment`` index."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        squares = [
            f"pow({axis} - {value!r}D, 2)" for axis, value in zip(_AXES, centroid)
        ]
        candidates.append(
            f"struct({' + '.join(squares)} AS distance, {segment} AS segment)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit centroids with Lloyd's algorithm, collecting one row per cluster in each iteration."""
    distinct_points = points.select(*_AXES).distinct()
    centroids = [
        tuple(row)
        for row in distinct_points.orderBy(xxhash64(*_AXES), *_AXES).take(num_segments)
    ]
    prev_centroids = None
    while True:
        segment = _nearest(centroids)["segment"]
        is_reassigned = (
            segment != _nearest(prev_centroids)["segment"]
            if prev_centroids
            else lit(True)
        )
        clusters = (
            points.groupBy(segment.alias("segment"))
            .agg(
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
                array(*[F.sum(axis) / count("*") for axis in _AXES]).alias("mean"),
            )
            .collect()
        )
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in clusters) for name in ("moved", "size")
        )
        if num_reassigned <= _CONVERGENCE_THRESHOLD * num_points:
            return prev_centroids
        # Never return centroids that leave a cluster empty; reseed it from the farthest point.
        prev_centroids = centroids if len(clusters) == len(centroids) else None
        means = [tuple(cluster["mean"]) for cluster in sorted(clusters)]
        while len(means) < len(centroids):
            farthest = F.max(struct(_nearest(means)["distance"], *_AXES))
            means.append(tuple(points.agg(farthest).first()[0][1:]))
        centroids = means
