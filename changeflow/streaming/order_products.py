"""A materialized join of two source tables, maintained incrementally from their change logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructType

from changeflow.functions.rows import struct_fields, all_not_null
from changeflow.jobs.merge import upsert_latest, semi_join_keys, anti_join_keys
from changeflow.operators.ordered import max_row_per_key
from changeflow.operators.replay import to_keyed_states, state_after, get_table_events
from changeflow.operators.skew import lookup_join
from changeflow.shop import ORDERS, PRODUCTS
from changeflow.sources.scratch import materialize
from changeflow.sources.versioned import VersionedTable
from changeflow.spec import TableSpec, schema_of
from changeflow.streaming.runner import TableJob

_ORDERS = ORDERS.narrowed("product_id", "quantity", "total_amount", "status")
_PRODUCTS = PRODUCTS.narrowed("title", "category", "list_price", "active")


class OrderProductView(TableJob):
    """Maintains non-deleted orders joined to their products as a regular table, ``<path>/view``.

    State tables keep each side's latest event per key, including deletes, so duplicate and late
    events have no effect. Each batch is upserted into both state tables, and stale view rows are
    then rejoined. A product change that only affects stock leaves the view unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._orders = VersionedTable(spark, f"{path}/orders", _state_schema(_ORDERS))
        self._products = VersionedTable(
            spark, f"{path}/products", _state_schema(_PRODUCTS)
        )
        flag_schema = schema_of(product_known=BooleanType())
        schema = StructType(
            [*_ORDERS.source_schema, *flag_schema, *_values_schema(_PRODUCTS)]
        )
        self._view = VersionedTable(spark, f"{path}/view", schema)

    @staticmethod
    def changes(
        order_envelopes_df: DataFrame, product_envelopes_df: DataFrame
    ) -> DataFrame:
        """Union both change logs into the job's input stream. Each row has only one side's key."""
        orders_df, products_df = (
            get_table_events(log_df, table).select(
                table.key, "log_seq", state_after().alias(table.name)
            )
            for log_df, table in (
                (order_envelopes_df, _ORDERS),
                (product_envelopes_df, _PRODUCTS),
            )
        )
        return orders_df.unionByName(products_df, allowMissingColumns=True)

    def seed(self, orders_df: DataFrame) -> None:
        """Bootstrap from an orders snapshot, unless the job is already initialized."""
        if not self._orders.version.number:
            snapshot_df = to_keyed_states(orders_df, _ORDERS)
            self._orders.append(
                snapshot_df.withColumn("log_seq", lit(None).cast("bigint"))
            )
        if not self._view.version.number:
            self._view.append(self._joined(_drop_deleted_orders(self._orders.read())))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch into both state tables, then refresh the view."""
        latest_events_df = materialize(
            max_row_per_key(batch_df, ["order_id", "product_id"], ["log_seq"])
        )
        changed_dfs = []
        for state_table, table in (
            (self._orders, _ORDERS),
            (self._products, _PRODUCTS),
        ):
            table_events_df = latest_events_df.where(all_not_null(table.key))
            updates_df = table_events_df.select(
                table.key, "log_seq", col(table.name).alias("state")
            )
            upsert_latest(state_table, updates_df, table.key, ["log_seq"])
            changed_dfs.append(
                materialize(
                    semi_join_keys(
                        state_table.read(), table_events_df.select(table.key)
                    )
                )
            )
        self._refresh_view(*changed_dfs)

    def result(self) -> DataFrame:
        """Read the materialized view."""
        return self._view.read()

    def _refresh_view(self, orders_df: DataFrame, products_df: DataFrame) -> None:
        """Rewrite stale view rows, given the current state of the keys in a batch."""
        order_ids_df = orders_df.select("order_id")
        view_product = when(col("product_known"), struct(*_PRODUCTS.value_columns))
        has_stale_product = all_not_null("log_seq") & ~view_product.eqNullSafe(
            col("state")
        )

        def join_unchanged_orders(view_df: DataFrame) -> DataFrame:
            return lookup_join(
                anti_join_keys(view_df, order_ids_df), products_df, ["product_id"]
            )

        def find_stale_rows(view_df: DataFrame) -> DataFrame:
            stale_df = (
                join_unchanged_orders(view_df)
                .where(has_stale_product)
                .select(*view_df.columns)
            )
            return semi_join_keys(view_df, order_ids_df).unionByName(stale_df)

        def refresh_rows(view_df: DataFrame) -> DataFrame:
            product_state = when(all_not_null("log_seq"), col("state")).otherwise(
                view_product
            )
            retained_df = _to_view_rows(
                join_unchanged_orders(view_df).withColumn("state", product_state)
            )
            return retained_df.unionByName(
                self._joined(_drop_deleted_orders(orders_df))
            )

        self._view.compact()
        self._view.rewrite(find_stale_rows, refresh_rows)

    def _joined(self, orders_df: DataFrame) -> DataFrame:
        return _to_view_rows(
            lookup_join(orders_df, self._products.read(), ["product_id"])
        )


def _values_schema(table: TableSpec) -> StructType:
    return StructType([table.source_schema[name] for name in table.value_columns])


def _state_schema(table: TableSpec) -> StructType:
    """Return the state table schema: key, latest ``log_seq`` and ``state`` (null if deleted)."""
    state_fields = schema_of(log_seq=LongType(), state=_values_schema(table))
    return StructType([table.source_schema[table.key], *state_fields])


def _drop_deleted_orders(orders_df: DataFrame) -> DataFrame:
    return orders_df.where(all_not_null("state")).select("order_id", "state.*")


def _to_view_rows(orders_df: DataFrame) -> DataFrame:
    """Flatten orders joined with their product ``state`` into the view schema."""
    product_known = all_not_null("state").alias("product_known")
    return orders_df.select(
        *_ORDERS.columns,
        product_known,
        *struct_fields("state", _PRODUCTS.value_columns),
    )
