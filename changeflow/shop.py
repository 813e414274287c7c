"""The shop's data model: CDC source tables, their topics and the target star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.spec import Field, TableSpec, schema_of

DATABASE = "ecommerce"
TOPIC_PREFIX = "ecommerce"

# Valid order statuses, in the source's declaration order.
STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
OPEN_STATUSES = ("pending", "processing", "shipped")
DELIVERED = "delivered"
CANCELLED = "cancelled"

ORDERS = TableSpec(
    database=DATABASE,
    name="orders",
    key="order_id",
    fields=(
        Field("order_id", LongType()),
        Field("user_id", IntegerType(), required=True),
        Field("product_id", IntegerType(), required=True),
        Field("quantity", IntegerType(), default=1),
        Field("price", DecimalType(10, 2), required=True),
        Field(
            "total_amount",
            DecimalType(12, 2),
            generated="quantity * price",
            label="total",
        ),
        Field("status", StringType(), default="pending", allowed=STATUSES),
        Field("payment_method", StringType(), max_length=50),
        Field("created_at", TimestampNTZType(), default_now=True),
        Field("updated_at", TimestampNTZType(), default_now=True, touch_on_update=True),
    ),
)

PAYMENTS = TableSpec(
    database=DATABASE,
    name="payments",
    key="payment_id",
    fields=(
        Field("payment_id", LongType()),
        Field("order_id", LongType()),
        Field("amount", DecimalType(12, 2)),
        Field("outcome", StringType()),
        Field("paid_at", TimestampNTZType()),
    ),
)

ORDER_NOTES = TableSpec(
    database=DATABASE,
    name="order_notes",
    key="note_id",
    fields=(
        Field("note_id", LongType()),
        Field("order_id", LongType()),
        Field("body", StringType()),
    ),
)

PRODUCTS = TableSpec(
    database=DATABASE,
    name="products",
    key="product_id",
    fields=(
        Field("product_id", LongType()),
        Field("title", StringType()),
        Field("category", StringType()),
        Field("list_price", DecimalType(10, 2)),
        Field("stock", IntegerType()),
        Field("active", BooleanType()),
        Field("launched_on", DateType()),
        Field("updated_at", TimestampNTZType()),
    ),
)

CUSTOMERS = TableSpec(
    database=DATABASE,
    name="customer",
    key="c_custkey",
    fields=(
        Field("c_custkey", LongType()),
        Field("c_name", StringType()),
        Field("c_nationkey", IntegerType()),
        Field("c_acctbal", DoubleType()),
        Field("c_mktsegment", StringType()),
    ),
)

LINE_ITEMS = TableSpec(
    database=DATABASE,
    name="lineitem",
    key=("l_orderkey", "l_linenumber"),
    fields=(
        Field("l_orderkey", LongType()),
        Field("l_partkey", LongType()),
        Field("l_suppkey", LongType()),
        Field("l_linenumber", IntegerType()),
        Field("l_quantity", DoubleType()),
        Field("l_extendedprice", DoubleType()),
        Field("l_discount", DoubleType()),
        Field("l_tax", DoubleType()),
        Field("l_returnflag", StringType()),
        Field("l_linestatus", StringType()),
        Field("l_shipdate", TimestampNTZType()),
    ),
)

TABLES = (ORDERS, PAYMENTS, ORDER_NOTES)
ORDERS_TOPIC = ORDERS.topic(TOPIC_PREFIX)
PAYMENTS_TOPIC = PAYMENTS.topic(TOPIC_PREFIX)


@dataclass(frozen=True)
class Dimension:
    """A dimension mapping ``value`` to a surrogate ``key``, referenced in facts by ``fact_key``."""

    table: str
    key: str
    value: str
    value_type: DataType
    fact_key: str

    @property
    def schema(self) -> StructType:
        """The dimension table's schema."""
        return schema_of(**{self.key: LongType(), self.value: self.value_type})


DIM_DATE = Dimension("dim_date", "date_key", "full_date", DateType(), "time_key")
DIM_STATUS = Dimension(
    "dim_order_status", "status_key", "status_name", StringType(), "status_key"
)
DIM_PAYMENT = Dimension(
    "dim_payment_method",
    "payment_method_key",
    "method_name",
    StringType(),
    "payment_method_key",
)
DIMENSIONS = (DIM_DATE, DIM_STATUS, DIM_PAYMENT)

# Maps each dimension to its DataFrame.
Dimensions = Mapping[Dimension, DataFrame]

FACT_TABLE = "fact_orders"
FACT_SCHEMA = schema_of(
    order_id=LongType(),
    user_key=IntegerType(),
    product_key=IntegerType(),
    time_key=LongType(),
    quantity=IntegerType(),
    price=DoubleType(),
    total_amount=DoubleType(),
    status_key=LongType(),
    payment_method_key=LongType(),
    created_at=TimestampType(),
)
