"""Grouping of row-level change events by source transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    timestamp_millis,
)

from changeflow.operators.capture import CREATE, DELETE, UPDATE, WRITE_OPS
from changeflow.operators.graph import connected_components
from changeflow.operators.replay import get_table_events
from changeflow.operators.skew import lookup_join
from changeflow.shop import ORDERS
from changeflow.sources.scratch import materialize


def transaction_summary(envelopes: DataFrame, database: str) -> DataFrame:
    """Compute the size, log sequence range and commit time of each transaction in a database."""
    op = col("op")
    changes = (
        envelopes.where((col("source_db") == database) & op.isin(*WRITE_OPS))
        .where(col("txn_id").isNotNull())
        .select("txn_id", "log_seq", "op", "source_table", "order_id", "ts_ms")
        .distinct()
    )
    return changes.groupBy("txn_id").agg(
        count_if(op == CREATE).alias("creates"),
        count_if(op == UPDATE).alias("updates"),
        count_if(op == DELETE).alias("deletes"),
        # A database has few tables, and a second distinct count would triple the shuffled rows.
        size(collect_set("source_table")).cast("bigint").alias("table_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("log_seq").alias("first_log_seq"),
        F.max("log_seq").alias("last_log_seq"),
        timestamp_millis(F.max("ts_ms")).alias("committed_at"),
    )


def transaction_groups(envelopes: DataFrame) -> DataFrame:
    """Group transactions that are transitively connected through shared orders.

    Groups share no orders, so each can be replayed or rolled back independently. The graph uses
    orders rather than transactions as nodes, so only multi-order transactions add edges, and the
    many single-order transactions of a hot order add none.
    """
    txn_orders = materialize(
        get_table_events(envelopes, ORDERS, WRITE_OPS)
        .where(col("txn_id").isNotNull())
        .select("txn_id", "order_id")
        .distinct()
    )
    anchors = txn_orders.groupBy("txn_id").agg(F.min("order_id").alias("anchor"))
    edges = lookup_join(txn_orders, anchors, ["txn_id"], "inner")
    components = connected_components(edges.select("order_id", "anchor"))

    def with_component(df: DataFrame, id_column: str) -> DataFrame:
        joined = lookup_join(
            df, components.withColumnRenamed("node", id_column), [id_column]
        )
        return joined.withColumn("component", coalesce("component", id_column)).drop(
            id_column
        )

    transactions = materialize(with_component(anchors, "anchor"))
    orders = with_component(txn_orders.select("order_id").distinct(), "order_id")
    groups = materialize(
        transactions.unionByName(orders, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("txn_id").alias("group_id"),
            count("txn_id").alias("group_transactions"),
            count_if(col("txn_id").isNull()).alias("group_orders"),
        )
    )
    return lookup_join(transactions, groups, ["component"], "inner").drop("component")
