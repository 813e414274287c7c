"""Queries that return the output of a single capture, ingest or load step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions import times, wire
from changeflow.functions.rows import struct_fields, all_not_null
from changeflow.operators import capture, decode, rules, star
from changeflow.plans.dataset import SOURCE_DUMP_AT, Dataset
from changeflow.shop import (
    DATABASE,
    DIM_DATE,
    DIM_PAYMENT,
    DIM_STATUS,
    FACT_TABLE,
    ORDERS,
    ORDERS_TOPIC,
    TOPIC_PREFIX,
    Dimension,
)
from changeflow.sources import lake, warehouse
from changeflow.sources.scratch import materialize, new_scratch_path
from changeflow.streaming import runner


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("change_envelopes")


def _read_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).topics().read(ORDERS_TOPIC)


def _read_inserts_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.apply_defaults(Dataset(spark, data_dir).read("order_inserts"), ORDERS)


def _round_trip_through_sink(stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    path = new_scratch_path(spark, "sink")
    runner.await_streams(
        runner.start_lake_sink(stream_df, f"{path}/rows", f"{path}/checkpoint")
    )
    return lake.lake_scan(spark, f"{path}/rows", stream_df.schema)


def _lookup_dimension_key(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    keyed_df = star.lookup_key(
        dataset.read("lake_orders"), dimension, dataset.read(dimension.table)
    )
    lookup_value = star.lookup_value(dimension).alias("lookup_value")
    return keyed_df.select("order_id", lookup_value, dimension.fact_key)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert requests with defaults applied to omitted columns."""
    input_columns = [field.name for field in ORDERS.fields if not field.generated]
    return _read_inserts_with_defaults(spark, data_dir).select(
        "request_id", *input_columns
    )


def generated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total of each insert request, before range validation."""
    computed_df = rules.compute_generated_columns(
        _read_inserts_with_defaults(spark, data_dir), ORDERS
    )
    return computed_df.select("request_id", "quantity", "price", "total_amount")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the IDs assigned to insert requests without one, assuming all are accepted."""
    missing_id_df = (
        _read_inserts_with_defaults(spark, data_dir)
        .where(~all_not_null("order_id"))
        .select("request_id")
    )
    orders_df = Dataset(spark, data_dir).read("source_orders")
    return rules.assign_ids(missing_id_df, orders_df, "order_id", ["request_id"])


def touch_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each order's update timestamp and total after applying pending updates."""
    dataset = Dataset(spark, data_dir)
    orders_df = dataset.read("source_orders")
    checked_df = rules.check_updates(dataset.read("order_updates"), orders_df, ORDERS)
    updated_df = rules.apply_updates(
        orders_df, materialize(checked_df.where(~rules.has_violations())), ORDERS
    )
    return updated_df.select("order_id", "total_amount", "updated_at")


def snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot read event for each order."""
    orders_df = Dataset(spark, data_dir).read("source_orders")
    events_df = capture.snapshot_events(orders_df, ORDERS, SOURCE_DUMP_AT)
    return events_df.select("op", "ts_ms", "source_db", "source_table", "after_row.*")


def filter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return envelopes that match the database and table include lists."""
    included_df = capture.filter_tables(
        _read_envelopes(spark, data_dir), [DATABASE], [f"{DATABASE}.*"]
    )
    return included_df.select("log_seq", "source_db", "source_table", "op")


def route_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic of each envelope."""
    return capture.route_topic(_read_envelopes(spark, data_dir), TOPIC_PREFIX).select(
        "log_seq", "topic"
    )


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after image of each change; all row fields are null for deletes."""
    return capture.unwrap_envelope(_read_envelopes(spark, data_dir)).select(
        "log_seq", "row.*"
    )


def rewrite_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's row, with deletes rewritten as the before image plus a delete flag."""
    rewritten_df = capture.rewrite_deletes(
        capture.unwrap_envelope(_read_envelopes(spark, data_dir))
    )
    return rewritten_df.select("log_seq", "row.*", wire.DELETED_FIELD)


def add_change_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation and timestamp metadata added to each change record."""
    enriched_df = capture.add_change_fields(
        capture.unwrap_envelope(_read_envelopes(spark, data_dir))
    )
    return enriched_df.select(
        "log_seq", "order_id", wire.OP_FIELD, wire.CHANGE_TIME_FIELD
    )


def encode_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's row with amounts as doubles and timestamps as epoch milliseconds."""
    return capture.flatten_changes(_read_envelopes(spark, data_dir)).select(
        "log_seq", "row.*"
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and value of each change record as JSON strings."""
    changes_df = capture.flatten_changes(
        Dataset(spark, data_dir).read_spread("change_envelopes")
    )
    json_columns = [
        wire.decode_value(col(name)).alias(name)
        for name in ("record_key", "record_value")
    ]
    return capture.encode_json(changes_df, ORDERS.key).select("log_seq", *json_columns)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the orders topic and archive its records unchanged."""
    return _round_trip_through_sink(
        Dataset(spark, data_dir).topics(for_decoding=False).stream(ORDERS_TOPIC)
    )


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all topics, excluding tombstones (null values)."""
    return decode.drop_tombstones(
        Dataset(spark, data_dir).topics(for_decoding=False).read()
    )


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order record's value as a string, or null if it is not valid UTF-8."""
    value_text = decode.record_text().alias("value_text")
    return _read_order_records(spark, data_dir).select(
        "record_partition", "record_offset", value_text
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema fields of each order record as strings, before casting."""
    fields = wire.parse_json(decode.record_text(), wire.text_schema(ORDERS.lake_schema))
    parsed_df = _read_order_records(spark, data_dir).withColumn("fields", fields)
    return parsed_df.select("record_partition", "record_offset", "fields.*")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed columns of each order record with its partition and offset."""
    parsed_df = decode.parse_fields(
        _read_order_records(spark, data_dir), ORDERS.lake_schema
    )
    columns = decode.cast_columns(ORDERS.lake_schema)
    return parsed_df.select("record_partition", "record_offset", *columns)


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each envelope's change time from epoch milliseconds to a timestamp."""
    changed_at = times.epoch_millis_to_timestamp(col("ts_ms")).alias("changed_at")
    return _read_envelopes(spark, data_dir).select("log_seq", "ts_ms", changed_at)


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each envelope's before and after images into top-level columns."""
    return _read_envelopes(spark, data_dir).select(
        "log_seq",
        *struct_fields("before_row", ORDERS.columns, "before_"),
        *struct_fields("after_row", ORDERS.columns, "after_"),
    )


def lake_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake to another directory through the exactly-once sink and return the copy."""
    return _round_trip_through_sink(Dataset(spark, data_dir).stream("lake_orders"))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all committed lake rows."""
    return Dataset(spark, data_dir).read("lake_orders")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's high-water mark: its maximum ``created_at``."""
    return warehouse.high_water_mark(Dataset(spark, data_dir).read(FACT_TABLE))


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake row's ``created_at``, normalized for comparison with the high-water mark."""
    return star.normalize_timestamp(lake_scan(spark, data_dir)).select(
        "order_id", "created_at"
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows selected for the next incremental load."""
    watermark = Dataset(spark, data_dir).warehouse().high_water_mark()
    return star.incremental_filter(lake_scan(spark, data_dir), watermark)


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC order creation date of each lake row."""
    order_date = times.derive_date("created_at").alias("order_date")
    return lake_scan(spark, data_dir).select("order_id", "created_at", order_date)


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date key for each lake row."""
    return _lookup_dimension_key(spark, data_dir, DIM_DATE)


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the status key for each lake row."""
    return _lookup_dimension_key(spark, data_dir, DIM_STATUS)


def lookup_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching payment method keys for each lake row."""
    return _lookup_dimension_key(spark, data_dir, DIM_PAYMENT)


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact rows of the next incremental load without appending them."""
    return star.to_facts(
        incremental_filter(spark, data_dir), Dataset(spark, data_dir).dimensions()
    )
