"""Join new orders to their payments across two CDC streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, unix_micros

from changeflow.functions.rows import all_not_null
from changeflow.functions.times import HOUR, MICROSECOND, period_number
from changeflow.operators.capture import CREATE
from changeflow.operators.decode import decode_records
from changeflow.operators.pruning import ID_BLOCK, prune_to_batch
from changeflow.operators.skew import lookup_join
from changeflow.shop import ORDERS, ORDERS_TOPIC, PAYMENTS, PAYMENTS_TOPIC
from changeflow.sources.scratch import materialize
from changeflow.streaming.runner import TableJob
from changeflow.streaming.state import RetractableTable, DeduplicationState

_OUTPUT_SCHEMA = "order_id bigint, created_at timestamp, payment_id bigint, amount double, paid_at timestamp"


class OrderPayments(TableJob):
    """Joins each new order to the approved payments made at most ``within`` after its creation.

    An unpaid order produces a row with null payment columns, which is retracted if a matching
    payment arrives later. Either side of the join may arrive first.
    """

    def __init__(self, spark: SparkSession, path: str, within: timedelta = HOUR):
        super().__init__(spark, path)
        self._within = within
        self._arrivals = DeduplicationState(
            spark, f"{path}/arrivals", _OUTPUT_SCHEMA, "order_id", ID_BLOCK
        )
        self._matches = RetractableTable(spark, f"{path}/matches", _OUTPUT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode each topic with its own schema and union the new orders and approved payments."""
        topic = col("topic")
        order_schema = ORDERS.narrowed("created_at").lake_schema
        orders = (
            decode_records(
                stream.where(topic == ORDERS_TOPIC), order_schema, change=["op"]
            )
            .where((col("op") == CREATE) & all_not_null("order_id", "created_at"))
            .select(*order_schema.names)
        )
        payments = (
            decode_records(stream.where(topic == PAYMENTS_TOPIC), PAYMENTS.lake_schema)
            .where(
                (col("outcome") == "approved")
                & all_not_null("payment_id", "order_id", "paid_at")
            )
            .drop("outcome")
        )
        return orders.unionByName(payments, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute the join for new orders and for orders that a new payment could match."""
        new_events = self._arrivals.add(batch, batch_id)
        if self._matches.is_new:
            self._matches.revise(batch_id, self._matched(new_events))
            return

        max_delay_us = self._within // MICROSECOND
        created_us = unix_micros("created_at")
        paid_us = unix_micros("paid_at")
        time_bounds = new_events.groupBy("order_id").agg(
            F.min(coalesce(created_us, paid_us - max_delay_us)).alias("earliest"),
            F.max(coalesce(created_us, paid_us)).alias("latest"),
        )
        earliest = col("earliest")
        latest = col("latest")
        is_affected = coalesce(
            created_us.between(earliest, latest),
            paid_us.between(earliest, latest + max_delay_us),
        )

        def filter_affected(rows: DataFrame) -> DataFrame:
            pruned = prune_to_batch(rows, new_events, "order_id", ID_BLOCK)
            with_bounds = lookup_join(pruned, time_bounds, ["order_id"], "inner")
            return with_bounds.where(is_affected).drop("earliest", "latest")

        events = materialize(filter_affected(self._arrivals.read()))
        self._matches.revise(
            batch_id, self._matched(events), self._matches.read(filter_affected)
        )

    def result(self) -> DataFrame:
        """Return the matched order-payment pairs and the unpaid orders."""
        return self._matches.read()

    def _matched(self, events: DataFrame) -> DataFrame:
        """Join on order ID and time bucket, so a hot key only pairs rows that are close in time."""
        orders = events.where(all_not_null("created_at")).select(
            "order_id", "created_at"
        )
        payments = events.where(all_not_null("paid_at")).drop("created_at")
        payment_period = period_number("paid_at", self._within)
        delay_us = unix_micros("paid_at") - unix_micros("created_at")
        paid = lookup_join(
            payments.withColumn(
                "period", explode(array(payment_period - 1, payment_period))
            ),
            orders.withColumn("period", period_number("created_at", self._within)),
            ["order_id", "period"],
            "inner",
        ).where(delay_us.between(0, self._within // MICROSECOND))
        unpaid = orders.join(
            paid.select(*orders.columns).distinct(), orders.columns, "left_anti"
        )
        return paid.drop("period").unionByName(unpaid, allowMissingColumns=True)
