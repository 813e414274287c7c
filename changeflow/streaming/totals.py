"""Streaming jobs that maintain aggregates incrementally from per-batch deltas."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, window

from changeflow.functions.rows import any_of, all_not_null, sum_or_zero
from changeflow.functions.times import HOUR, MICROSECOND
from changeflow.operators.capture import CREATE, DELETE, WRITE_OPS
from changeflow.operators.decode import decode_records
from changeflow.operators.pruning import DAY_BLOCK, ID_BLOCK
from changeflow.operators.replay import is_event_of
from changeflow.shop import ORDERS
from changeflow.streaming.runner import TableJob
from changeflow.streaming.state import AggregateTable, DeduplicationState


def _assign_windows(
    rows: DataFrame, time_col: str, length: timedelta, step: timedelta
) -> DataFrame:
    """Emit each row once per window it falls in, adding ``window_start`` and ``window_end``."""
    intervals = [
        f"{duration // MICROSECOND} microseconds" for duration in (length, step)
    ]
    windowed = rows.withColumn("window", window(time_col, *intervals))
    bounds = {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
    return windowed.withColumns(bounds).drop("window")


class Heartbeat(TableJob):
    """Reports each topic's record count and latest record time for every ``period``."""

    def __init__(
        self, spark: SparkSession, path: str, period: timedelta = timedelta(seconds=10)
    ):
        super().__init__(spark, path)
        self._period = period
        self._progress = AggregateTable(
            spark,
            f"{path}/progress",
            "topic string, window_start timestamp, window_end timestamp, record_count bigint, "
            "latest_ts timestamp",
            lambda rows: rows.groupBy("topic", "window_start", "window_end").agg(
                F.sum("record_count").alias("record_count"),
                F.max("latest_ts").alias("latest_ts"),
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Assign each record to a tumbling window without reading its payload."""
        timestamps = stream.select("topic", col("record_ts").alias("latest_ts"))
        windowed = _assign_windows(timestamps, "latest_ts", self._period, self._period)
        return windowed.withColumn("record_count", lit(1))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's counts into new or existing windows."""
        self._progress.merge(batch, batch_id)

    def result(self) -> DataFrame:
        """Return one row per topic and non-empty window."""
        return self._progress.read()


class SlidingRevenue(TableJob):
    """Aggregates new order counts and revenue by payment method over sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = HOUR,
        step: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, path)
        self._length = length
        self._step = step
        self._schema = ORDERS.narrowed(
            "total_amount", "payment_method", "created_at"
        ).lake_schema
        self._orders = DeduplicationState(
            spark, f"{path}/orders", self._schema, "order_id", ID_BLOCK
        )
        self._windows = AggregateTable(
            spark,
            f"{path}/windows",
            "window_start timestamp, window_end timestamp, payment_method string, "
            "order_count bigint, amount double",
            lambda rows: rows.groupBy(
                "window_start", "window_end", "payment_method"
            ).agg(
                F.sum("order_count").alias("order_count"),
                sum_or_zero("amount").alias("amount"),
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode the orders topic and keep only create events."""
        changes = decode_records(stream, self._schema, change=["op"])
        creates = changes.where(
            (col("op") == CREATE) & all_not_null("order_id", "created_at")
        )
        return creates.select(*self._schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch's orders and add them to the window aggregates."""
        new_orders = self._orders.add(batch, batch_id)
        deltas = new_orders.withColumns(
            {"order_count": lit(1), "amount": col("total_amount")}
        )
        self._windows.merge(
            _assign_windows(deltas, "created_at", self._length, self._step), batch_id
        )

    def result(self) -> DataFrame:
        """Return one row per window and payment method with at least one order."""
        return self._windows.read()


class LiveTotals(TableJob):
    """Maintains order count, units and amount per product and status from the change log.

    Each change adds its after image and subtracts its before image, so no order lookup is needed.
    """

    _IMAGE = ORDERS.narrowed(
        "product_id", "status", "quantity", "total_amount"
    ).source_schema[1:]
    _SUMS = ("order_count", "units", "amount")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self._IMAGE
        )
        self._images = DeduplicationState(
            spark,
            f"{path}/images",
            f"log_seq bigint, ts_ms bigint, sign int, {ddl}",
            "ts_ms",
            DAY_BLOCK,
        )
        self._totals = AggregateTable(
            spark,
            f"{path}/totals",
            "product_id int, status string, order_count bigint, units bigint, amount decimal(38,2)",
            self._add_up,
        )

    def seed(self, orders: DataFrame) -> None:
        """Initialize the totals from the snapshot at the start of the log. No-op on restart."""
        self._totals.seed(self._shares(orders, lit(1)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Explode order changes into signed row images: +1 for after and -1 for before."""

        def sign_image(sign: int, image_col: str, excluded_op: str) -> Column:
            fields = struct(*[f"{image_col}.{name}" for name in self._IMAGE.names])
            has_image = (col("op") != excluded_op) & all_not_null(image_col)
            return struct(
                lit(sign).alias("sign"), when(has_image, fields).alias("image")
            )

        signed = array(
            sign_image(1, "after_row", DELETE), sign_image(-1, "before_row", CREATE)
        )
        changes = stream.where(is_event_of(ORDERS, WRITE_OPS))
        images = changes.select("log_seq", "ts_ms", inline(signed)).where(
            all_not_null("image")
        )
        return images.select("log_seq", "ts_ms", "sign", "image.*")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch's row images and apply their deltas to the stored totals."""
        new_images = self._images.add(batch, batch_id)
        self._totals.merge(self._shares(new_images, col("sign")), batch_id)

    def result(self) -> DataFrame:
        """Return one row per product and status with at least one nonzero total."""
        return self._totals.read()

    @staticmethod
    def _shares(images: DataFrame, sign: Column) -> DataFrame:
        return images.select(
            "product_id",
            "status",
            sign.alias("order_count"),
            (sign * col("quantity").cast("bigint")).alias("units"),
            (sign * col("total_amount")).alias("amount"),
        )

    @classmethod
    def _add_up(cls, deltas: DataFrame) -> DataFrame:
        sums = [sum_or_zero(name).alias(name) for name in cls._SUMS]
        totals = deltas.groupBy("product_id", "status").agg(*sums)
        return totals.where(any_of(col(name) != 0 for name in cls._SUMS))
