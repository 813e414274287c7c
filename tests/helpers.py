"""Test helpers for building small DataFrames and collecting results. All times are naive UTC."""

import io
import json
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.functions.times import epoch_ms
from changeflow.operators.capture import envelope_schema
from changeflow.shop import DIM_DATE, DIM_PAYMENT, DIM_STATUS, ORDERS, ORDERS_TOPIC
from changeflow.sources import files
from changeflow.sources.topics import RECORD_SCHEMA
from changeflow.sources.warehouse import ParquetWarehouse

START_TIME = datetime(2025, 7, 18)


def at(**offset):
    """Return START_TIME plus the given offset."""
    return START_TIME + timedelta(**offset)


def ms(**offset):
    """Return START_TIME plus the given offset, in epoch milliseconds."""
    return epoch_ms(at(**offset))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def to_naive_arrow(df):
    """Convert a DataFrame to an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_dicts(df):
    return to_naive_arrow(df).to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    assert Counter(collect_tuples(df)) == Counter(expected)


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sample_dir(name):
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def stage_totals(spark):
    """Count the rows ``scanned`` and ``shuffled`` by all Spark stages run inside the block."""
    context = spark.sparkContext._jsc.sc()
    totals = Counter()

    def get_latest_job_id():
        context.listenerBus().waitUntilEmpty()
        jobs = context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    prev_job_id = get_latest_job_id()
    yield totals
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(prev_job_id + 1, get_latest_job_id() + 1),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages from the status store. Those processed no rows.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            totals.update(
                scanned=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
    assert totals["scanned"] and totals["shuffled"]


def remove_batch_log_entry(log_dir, batch_id):
    """Delete a batch's streaming log entry to simulate a crash just before it was written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (log_dir / name).unlink()


def fail_commit_once(monkeypatch, table_name):
    """Fail the next commit to the table in directory ``table_name`` after its files are written."""
    create_text = files.create_text
    failures = [OSError("storage went away")]

    def flaky_create_text(spark, path, text):
        if failures and f"/{table_name}/_versions/" in path:
            raise failures.pop()
        create_text(spark, path, text)

    monkeypatch.setattr(files, "create_text", flaky_create_text)


def make_order(order_id, **overrides):
    """Build a row for the source orders table."""
    defaults = {"user_id": 1, "product_id": 2, "quantity": 1, "price": Decimal("5.00")}
    defaults |= {
        "total_amount": Decimal("5.00"),
        "status": "pending",
        "payment_method": "card",
    }
    return {
        "order_id": order_id,
        **defaults,
        "created_at": START_TIME,
        "updated_at": START_TIME,
        **overrides,
    }


def make_lake_row(order_id, **overrides):
    """Build an order row as stored in the data lake."""
    return make_order(order_id, **{"price": 5.0, "total_amount": 5.0, **overrides})


def make_change_log(spark, *events):
    """Build an orders change log from (op, order_id, before, after[, overrides]) tuples."""
    rows = []
    for log_seq, (op, order_id, before, after, *overrides) in enumerate(
        events, start=1
    ):
        row = {
            "log_seq": log_seq,
            "op": op,
            "order_id": order_id,
            "ts_ms": ms(seconds=log_seq),
        }
        row |= {"source_db": "ecommerce", "source_table": "orders"}
        rows.append(row | {"before_row": before, "after_row": after} | dict(*overrides))
    return create_df(spark, envelope_schema(ORDERS), rows)


def records(spark, values, first_offset=0, topic=ORDERS_TOPIC):
    """Build records for one topic partition from None, bytes, str or JSON-serializable values."""

    def serialize(value):
        if value is None or isinstance(value, bytes):
            return value
        return (value if isinstance(value, str) else json.dumps(value)).encode()

    rows = [
        (b"key", serialize(value), topic, 0, offset, at(seconds=offset), 0)
        for offset, value in enumerate(values, start=first_offset)
    ]
    return create_df(spark, RECORD_SCHEMA, rows)


def append_parquet_file(df, directory):
    """Append a DataFrame to a directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(str(directory))


def create_test_warehouse(spark, path):
    """Create a warehouse with dimensions only. The 'voucher' payment method has two keys."""
    warehouse = ParquetWarehouse(spark, str(path))
    dimension_rows = {
        DIM_DATE: [(20250718, START_TIME.date())],
        DIM_STATUS: [(1, "pending"), (4, "delivered")],
        DIM_PAYMENT: [(1, "card"), (7, "voucher"), (3, "voucher"), (9, None)],
    }
    for dimension, rows in dimension_rows.items():
        warehouse.table(dimension.table).append(
            create_df(spark, dimension.schema, rows).coalesce(1)
        )
    return warehouse
