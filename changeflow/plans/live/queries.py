"""Queries that run a streaming job until it has caught up, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.plans.dataset import Dataset
from changeflow.shop import ORDERS_TOPIC, PAYMENTS_TOPIC
from changeflow.sources.scratch import new_scratch_path
from changeflow.streaming.facts import DirectFactLoad
from changeflow.streaming.ingest import DeduplicatingIngest
from changeflow.streaming.order_products import OrderProductView
from changeflow.streaming.payments import OrderPayments
from changeflow.streaming.replica import Replica
from changeflow.streaming.sessions import UserSessions
from changeflow.streaming.stuck_orders import StuckOrders
from changeflow.streaming.totals import Heartbeat, LiveTotals, SlidingRevenue


def heartbeat_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's progress in ten-second windows."""
    records = Dataset(spark, data_dir).topics(for_decoding=False).stream()
    return Heartbeat(spark, new_scratch_path(spark, "heartbeat")).catch_up(records)


def stream_upsert_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the orders table from its topic, using upserts and soft deletes."""
    records = Dataset(spark, data_dir).topics().stream(ORDERS_TOPIC)
    path = new_scratch_path(spark, "replica")
    Replica(spark, path).catch_up(records)
    # Processing the initial backlog is slow, so restart to pick up records that arrived meanwhile.
    return Replica(spark, path).catch_up(records)


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream so the lake contains each order change once."""
    records = Dataset(spark, data_dir).topics().stream(ORDERS_TOPIC)
    return DeduplicatingIngest(spark, new_scratch_path(spark, "deduplicated")).catch_up(
        records
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts directly from the orders topic rather than from the lake."""
    dataset = Dataset(spark, data_dir)
    job = DirectFactLoad(
        spark, new_scratch_path(spark, "direct_load"), dataset.dimensions
    )
    return job.catch_up(dataset.topics().stream(ORDERS_TOPIC))


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new orders and revenue by payment method in 1-hour windows sliding by 15 minutes."""
    records = Dataset(spark, data_dir).topics().stream(ORDERS_TOPIC)
    return SlidingRevenue(spark, new_scratch_path(spark, "sliding_revenue")).catch_up(
        records
    )


def stream_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per product and status, seeded from a dump of the orders."""
    dataset = Dataset(spark, data_dir)
    job = LiveTotals(spark, new_scratch_path(spark, "live_totals"))
    job.seed(dataset.read("base_orders"))
    return job.catch_up(dataset.stream("change_envelopes"))


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an open order has not changed for three days."""
    envelopes = Dataset(spark, data_dir).stream("change_envelopes")
    return StuckOrders(spark, new_scratch_path(spark, "stuck_orders")).catch_up(
        envelopes
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's orders into purchase sessions as lake files arrive."""
    lake = Dataset(spark, data_dir).stream("lake_orders")
    return UserSessions(spark, new_scratch_path(spark, "user_sessions")).catch_up(lake)


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new orders to their payments and identify orders not paid within an hour."""
    records = Dataset(spark, data_dir).topics().stream(ORDERS_TOPIC, PAYMENTS_TOPIC)
    return OrderPayments(spark, new_scratch_path(spark, "order_payments")).catch_up(
        records
    )


def stream_order_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a view joining orders to products from both tables' change logs."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "order_products")
    change_logs = dataset.stream("change_envelopes"), dataset.stream(
        "product_envelopes"
    )
    changes = OrderProductView.changes(*change_logs)
    job = OrderProductView(spark, path)
    job.seed(dataset.read("base_orders"))
    job.catch_up(changes)
    # Processing the initial backlog is slow, so restart to pick up records that arrived meanwhile.
    return OrderProductView(spark, path).catch_up(changes)
