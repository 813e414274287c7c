"""Derive order state from topic records.

Offsets alone cannot order a key's records, because keys move between partitions and records can
be redelivered. Records are ordered by change time, with topic position only as a tiebreaker.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from changeflow.functions.rows import all_not_null
from changeflow.operators.decode import decode_records
from changeflow.operators.ordered import max_row_per_key, latest_before, scan
from changeflow.shop import ORDERS, ORDERS_TOPIC, PAYMENTS, PAYMENTS_TOPIC
from changeflow.sources.scratch import materialize
from changeflow.sources.topics import POSITION_COLUMNS
from changeflow.spec import TableSpec

CHANGE_ORDER = ("change_ms", *POSITION_COLUMNS)


def keyed_changes(records: DataFrame, table: TableSpec) -> DataFrame:
    """Decode records, dropping those with a null key or change time.

    The result has the position columns, the table's columns, ``change_ms`` and ``deleted``.
    """
    changes = decode_records(
        records, table.lake_schema, POSITION_COLUMNS, ["change_ms", "deleted"]
    )
    valid_changes = changes.where(all_not_null(table.key, "change_ms"))
    return valid_changes.withColumn("deleted", col("deleted").eqNullSafe(True))


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key from the output of ``keyed_changes``."""
    return max_row_per_key(changes, [key], CHANGE_ORDER)


def get_deleted_keys(records: DataFrame, table: TableSpec) -> DataFrame:
    """Return the keys whose latest record is a delete, with the delete time as ``deleted_ms``."""
    latest = get_latest_changes(keyed_changes(records, table.narrowed()), table.key)
    return latest.where("deleted").select(
        table.key, col("change_ms").alias("deleted_ms")
    )


def payment_order_as_of(records: DataFrame) -> DataFrame:
    """As-of join each payment record to the order version in effect at the time of the payment.

    Both topics are merged into one timeline per order, and the latest order version is
    forward-filled onto each payment. This avoids joining a payment to every version of its order.
    """
    is_payment = col("is_payment")
    payment_fields = PAYMENTS.narrowed("amount").lake_schema
    order_fields = ORDERS.narrowed("status", "total_amount").lake_schema
    decoded = decode_records(
        records.where(col("topic").isin(ORDERS_TOPIC, PAYMENTS_TOPIC)),
        StructType([*payment_fields, *order_fields]),
        keep=[(col("topic") == PAYMENTS_TOPIC).alias("is_payment"), *POSITION_COLUMNS],
        change=["change_ms", "deleted"],
    )
    has_key = when(is_payment, col("payment_id")).otherwise(col("order_id")).isNotNull()
    timeline = materialize(decoded.where(has_key & all_not_null("change_ms")))

    version = when(
        ~is_payment, struct("change_ms", "status", "total_amount", "deleted")
    )
    matched = scan(
        timeline,
        ["order_id"],
        ["change_ms", "is_payment", *POSITION_COLUMNS],
        match=latest_before(version),
    )
    order = when(~col("match.deleted").eqNullSafe(True), col("match"))
    return matched.where(is_payment).select(
        *POSITION_COLUMNS,
        "payment_id",
        "order_id",
        "amount",
        order["change_ms"].alias("order_change_ms"),
        order["status"].alias("order_status"),
        order["total_amount"].alias("order_total"),
    )
