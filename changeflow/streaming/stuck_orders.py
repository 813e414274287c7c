"""Alerts for open orders that exceed an inactivity timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, when

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import MILLISECOND
from changeflow.operators.capture import DELETE, WRITE_OPS
from changeflow.operators.ordered import max_row_per_key, lead_value, scan
from changeflow.operators.pruning import ID_BLOCK, prune_to_batch
from changeflow.operators.replay import get_table_events
from changeflow.operators.skew import lookup_join
from changeflow.shop import OPEN_STATUSES, ORDERS
from changeflow.sources.scratch import materialize
from changeflow.streaming.runner import TableJob
from changeflow.streaming.state import RetractableTable, DeduplicationState


class StuckOrders(TableJob):
    """Maintains an alert for each event after which an open order had no change within ``timeout``.

    Timeouts use event time: the clock is the maximum ``ts_ms`` seen in the change log. An alert
    is retracted if a late event invalidates it.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(hours=72)
    ):
        super().__init__(spark, path)
        self._limit_ms = timeout // MILLISECOND
        self._events = DeduplicationState(
            spark,
            f"{path}/events",
            "log_seq bigint, order_id bigint, ts_ms bigint, open_status string",
            "order_id",
            ID_BLOCK,
        )
        self._alerts = RetractableTable(
            spark,
            f"{path}/alerts",
            "log_seq bigint, order_id bigint, status string, alert_at timestamp, "
            "resolved_at timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select order changes with their event time and, if the order is open, its status."""
        status = col("after.status")
        is_open = (col("op") != DELETE) & status.isin(*OPEN_STATUSES)
        return get_table_events(stream, ORDERS, WRITE_OPS).select(
            "log_seq", "order_id", "ts_ms", when(is_open, status).alias("open_status")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute alerts for events that may have a new successor or may have just timed out."""
        new_events = self._events.add(batch, batch_id)
        if self._alerts.has_batch(batch_id):
            return
        batch_max_ms = new_events.agg(F.max("ts_ms")).first()[0]
        if batch_max_ms is None:
            return
        prev_clock_ms = self._alerts.notes.get("clock_ms", batch_max_ms)
        clock_ms = max(prev_clock_ms, batch_max_ms)
        notes = {"clock_ms": clock_ms}
        if self._alerts.is_new:
            self._alerts.revise(
                batch_id, self._raise_alerts(new_events, clock_ms), notes=notes
            )
            return

        affected_events = self._in_doubt(new_events, prev_clock_ms, clock_ms)

        def filter_affected(alerts: DataFrame) -> DataFrame:
            pruned = prune_to_batch(alerts, affected_events, "order_id", ID_BLOCK)
            return pruned.join(affected_events, "log_seq", "left_semi")

        new_alerts = self._raise_alerts(affected_events, clock_ms)
        self._alerts.revise(
            batch_id, new_alerts, self._alerts.read(filter_affected), notes
        )

    def result(self) -> DataFrame:
        """Return the alerts. ``resolved_at`` is the time of the order's next change, if any."""
        return self._alerts.read()

    def _in_doubt(
        self, new_events: DataFrame, prev_clock_ms: int, clock_ms: int
    ) -> DataFrame:
        """Return each order's events, starting one before its first new or newly timed-out event.

        The affected orders are materialized so that Spark has size statistics and broadcasts
        them. The stored events can then be filtered without a shuffle.
        """
        is_due = col("ts_ms").between(
            prev_clock_ms - self._limit_ms, clock_ms - self._limit_ms
        )
        due_events = self._events.read().where(all_not_null("open_status") & is_due)
        min_seq = F.min("log_seq").alias("start")
        start_seqs = materialize(
            new_events.unionByName(due_events).groupBy("order_id").agg(min_seq)
        )
        history = lookup_join(
            self._events.read_near(start_seqs), start_seqs, ["order_id"], "inner"
        )
        is_earlier = col("log_seq") < col("start")
        predecessors = max_row_per_key(
            history.where(is_earlier), ["order_id"], ["log_seq"]
        )
        return materialize(
            history.where(~is_earlier).unionByName(predecessors).drop("start")
        )

    def _raise_alerts(self, events: DataFrame, clock_ms: int) -> DataFrame:
        with_next_ts = scan(
            events, ["order_id"], ["log_seq"], next_ms=lead_value(col("ts_ms"))
        )
        deadline = col("ts_ms") + self._limit_ms
        is_overdue = coalesce("next_ms", lit(clock_ms)) > deadline
        return with_next_ts.where(all_not_null("open_status") & is_overdue).select(
            "log_seq",
            "order_id",
            col("open_status").alias("status"),
            timestamp_millis(deadline).alias("alert_at"),
            timestamp_millis("next_ms").alias("resolved_at"),
        )
