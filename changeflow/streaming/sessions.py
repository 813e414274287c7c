"""Incremental sessionization of purchases as lake files arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import MICROSECOND, period_number
from changeflow.operators.pruning import ID_BLOCK
from changeflow.shop import ORDERS
from changeflow.streaming.runner import TableJob
from changeflow.streaming.state import RetractableTable, DeduplicationState


class UserSessions(TableJob):
    """Groups each user's purchases into sessions with a maximum inactivity gap of ``gap``.

    A late purchase can extend an existing session or merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._gap = gap
        self._schema = ORDERS.narrowed("user_id", "created_at").lake_schema
        self._purchases = DeduplicationState(
            spark, f"{path}/purchases", self._schema, "order_id", ID_BLOCK
        )
        self._sessions = RetractableTable(
            spark,
            f"{path}/sessions",
            "user_id int, session_start timestamp, last_order_at timestamp, purchase_count bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the purchase columns and drop rows where any of them is null."""
        return stream.select(*self._schema.names).where(
            all_not_null(*self._schema.names)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Sessionize new purchases and merge them with stored sessions within the gap."""
        new_purchases = self._purchases.add(batch, batch_id)
        single_purchase_sessions = new_purchases.selectExpr(
            "user_id",
            "created_at AS session_start",
            "created_at AS last_order_at",
            "1 AS purchase_count",
        )
        # A user's purchases in the same gap-sized time bucket always share a session.
        # Pre-aggregating them limits even hot keys, such as a guest account, to one row per bucket.
        period = period_number("session_start", self._gap).alias("run")
        partial_sessions = _aggregate_sessions(
            single_purchase_sessions.groupBy("user_id", period)
        )
        if self._sessions.is_new:
            self._sessions.revise(batch_id, self._joined(partial_sessions))
            return
        stored = self._sessions.read(
            lambda sessions: self._within_reach(sessions, new_purchases)
        )
        self._sessions.revise(
            batch_id, self._joined(partial_sessions.unionByName(stored)), stored
        )

    def result(self) -> DataFrame:
        """Return one row per user session."""
        return self._sessions.read()

    def _within_reach(self, sessions: DataFrame, purchases: DataFrame) -> DataFrame:
        gap_us = self._gap // MICROSECOND
        created_us = unix_micros("created_at")
        bounds = purchases.groupBy(col("user_id").alias("buyer")).agg(
            (F.min(created_us) - gap_us).alias("earliest"),
            (F.max(created_us) + gap_us).alias("latest"),
        )
        overlaps = (
            (col("user_id") == col("buyer"))
            & (unix_micros("last_order_at") >= col("earliest"))
            & (unix_micros("session_start") <= col("latest"))
        )
        # A literal bound enables Parquet predicate pushdown, skipping sessions too old to merge.
        earliest_us = purchases.agg(F.min(created_us) - gap_us).first()[0]
        cutoff = timestamp_micros(lit(earliest_us).cast("bigint"))
        return sessions.where(col("last_order_at") >= cutoff).join(
            bounds, overlaps, "left_semi"
        )

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge each user's sessions that overlap or are within the gap of each other."""
        window = Window.partitionBy("user_id").orderBy("session_start", "last_order_at")
        prev_end = F.max("last_order_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_us = unix_micros("session_start") - unix_micros(prev_end)
        numbered = sessions.withColumn(
            "opens", idle_us > self._gap // MICROSECOND
        ).withColumn("run", count_if("opens").over(window))
        return _aggregate_sessions(numbered.groupBy("user_id", "run"))


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum("purchase_count").alias("purchase_count"),
    ).drop("run")
