"""Command-line interface: one subcommand per job, with all paths and connections as arguments."""

import argparse
import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.times import utc
from changeflow.jobs import flow, lake_care, load, maintenance
from changeflow.jobs.source_table import bulk_insert, bulk_update, merge_change_log
from changeflow.operators.capture import envelope_schema
from changeflow.plans.catalog import discover_queries
from changeflow.session import build_session
from changeflow.shop import ORDERS, ORDERS_TOPIC, PAYMENTS_TOPIC, PRODUCTS, TOPIC_PREFIX
from changeflow.sources.jdbc import Database
from changeflow.sources.lake import file_stream, lake_scan, working_copy
from changeflow.sources.topics import Topics, topic_source
from changeflow.sources.versioned import VersionedTable
from changeflow.sources.warehouse import ParquetWarehouse, SqlWarehouse, Warehouse
from changeflow.spec import TableSpec
from changeflow.streaming import evolving, facts, ingest, totals
from changeflow.streaming.order_products import OrderProductView
from changeflow.streaming.payments import OrderPayments
from changeflow.streaming.recoverable import RecoverableLake
from changeflow.streaming.replica import Replica
from changeflow.streaming.runner import TableJob, await_streams
from changeflow.streaming.sessions import UserSessions
from changeflow.streaming.stuck_orders import StuckOrders

# Maps JDBC connection properties to the environment variables holding SQL warehouse credentials.
CREDENTIAL_ENV_VARS = {
    "user": "CHANGEFLOW_JDBC_USER",
    "password": "CHANGEFLOW_JDBC_PASSWORD",
}

StreamJob = TableJob | ingest.ValidatingIngest

# Streaming jobs that read only from topics, with their subscriptions (empty means all topics).
_TOPIC_JOBS: dict[str, tuple[type[StreamJob], Sequence[str]]] = {
    "validate": (ingest.ValidatingIngest, [ORDERS_TOPIC]),
    "deduplicate": (ingest.DeduplicatingIngest, [ORDERS_TOPIC]),
    "evolve": (evolving.EvolvingIngest, [ORDERS_TOPIC]),
    "replica": (Replica, [ORDERS_TOPIC]),
    "sliding-revenue": (totals.SlidingRevenue, [ORDERS_TOPIC]),
    "order-payments": (OrderPayments, [ORDERS_TOPIC, PAYMENTS_TOPIC]),
    "heartbeat": (totals.Heartbeat, []),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


_KEY_VALUE_OPTION = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "--topics": {
        "required": True,
        "help": "kafka://host:port, or a folder of record files",
    },
    "--topic-option": {
        **_KEY_VALUE_OPTION,
        "help": "an option of Spark's Kafka or file source",
    },
    "--prefix": {
        "default": TOPIC_PREFIX,
        "help": "the first part of the topics' names",
    },
    "--include-database": {
        "nargs": "+",
        "default": flow.ChangePublisher.databases,
        "metavar": "REGEX",
    },
    "--include-table": {
        "nargs": "+",
        "default": flow.ChangePublisher.tables,
        "metavar": "REGEX",
    },
    "--changes": {"required": True, "help": "a Parquet folder of change envelopes"},
    "--dump": {"required": True, "help": "a Parquet dump of the table"},
    "--description": {
        "type": Path,
        "help": "a JSON description of the table, if not the orders",
    },
    "--product-changes": {
        "required": True,
        "help": "a Parquet folder of the products' envelopes",
    },
    "--dumped-at": {"required": True, "type": utc, "help": "when the dump was taken"},
    "--requests": {"required": True, "help": "a Parquet folder of requests"},
    "--source": {
        "required": True,
        "help": "the Parquet folder or versioned table to read",
    },
    "--table": {"required": True, "help": "the folder of a versioned table"},
    "--lake": {"required": True, "help": "the lake's folder"},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--start": {"choices": ["earliest", "latest"], "default": "earliest"},
    "--interval": {
        "help": "such as '10 seconds'; without it the stream stops once caught up"
    },
    "--with-metadata": {
        "action": "store_true",
        "help": "keep operation, time and position",
    },
    "--tables": {
        "type": Path,
        "help": "a JSON list of tables, each landed in its own subfolder",
    },
    "--warehouse": {
        "required": True,
        "help": "the warehouse's folder, or its jdbc: address",
    },
    "--namespace": {"help": "the database schema that holds a SQL warehouse's tables"},
    "--jdbc-property": {
        **_KEY_VALUE_OPTION,
        "help": "a property of the connection to a SQL warehouse",
    },
    "--retries": {"type": int, "default": load.Retry.times},
    "--retry-seconds": {"type": float, "default": load.Retry.delay.total_seconds()},
    "--since": {"required": True, "type": utc, "help": "the start of the range"},
    "--until": {
        "required": True,
        "type": utc,
        "help": "the end of the range, not included",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--data": {"required": True, "help": "a folder with one <table>.parquet per table"},
    "--save": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
    "name": {"help": "one of the names that the command 'queries' lists"},
    "job": {"choices": list(_TOPIC_JOBS)},
}
_TOPIC_ARGS = ("--topics", "--topic-option")
_CAPTURE_ARGS = (*_TOPIC_ARGS, "--prefix", "--include-database", "--include-table")
_WAREHOUSE_ARGS = ("--warehouse", "--namespace", "--jdbc-property")
_TABLE_JOB_ARGS = ("--output", "--interval", "--save")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _open_topics(spark: SparkSession, args: Namespace) -> Topics:
    return topic_source(spark, args.topics, dict(args.topic_option))


def _build_publisher(spark: SparkSession, args: Namespace) -> flow.ChangePublisher:
    include_patterns = (args.include_database, args.include_table)
    return flow.ChangePublisher(
        _open_topics(spark, args), args.prefix, *include_patterns
    )


def _read_change_stream(
    spark: SparkSession, args: Namespace, table: TableSpec = ORDERS
) -> DataFrame:
    return file_stream(spark, args.changes, envelope_schema(table))


def _load_table_spec(args: Namespace) -> TableSpec:
    if args.description is None:
        return ORDERS
    return TableSpec.from_dict(json.loads(args.description.read_text()))


def _load_table_specs(args: Namespace) -> list[TableSpec]:
    if args.tables is None:
        raise SystemExit("this command needs --tables")
    return [TableSpec.from_dict(table) for table in json.loads(args.tables.read_text())]


def _lake(spark: SparkSession, args: Namespace) -> DataFrame:
    return lake_scan(spark, args.lake, ORDERS.lake_schema)


def _open_parquet_warehouse(spark: SparkSession, args: Namespace) -> ParquetWarehouse:
    if args.warehouse.startswith("jdbc:"):
        raise SystemExit("this command needs a warehouse folder, not a SQL database")
    return ParquetWarehouse(spark, args.warehouse)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return _open_parquet_warehouse(spark, args)
    credentials = {
        name: os.environ[var]
        for name, var in CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    database = Database(args.warehouse, dict(args.jdbc_property) | credentials)
    return SqlWarehouse(spark, database, args.namespace)


def _open_star_schema(
    spark: SparkSession, args: Namespace
) -> tuple[Callable, VersionedTable | None]:
    """Return the dimension reader and the fact table, which is None for a SQL warehouse.

    A SQL warehouse cannot commit a batch ID atomically with the batch's rows, so only its
    dimensions are used.
    """
    warehouse = _open_warehouse(spark, args)
    is_parquet = isinstance(warehouse, ParquetWarehouse)
    return warehouse.dimensions, warehouse.table() if is_parquet else None


@_register_command("copy", "--source", "--table")
def _copy(spark: SparkSession, args: Namespace) -> None:
    """Start a versioned table from Parquet files, which it shares and never changes."""
    working_copy(spark, args.source, args.table)


@_register_command("insert", "--requests", "--table", "--output")
def _insert(spark: SparkSession, args: Namespace) -> None:
    """Apply insert requests to the orders table and write validation results to the output."""
    bulk_insert(
        lake_scan(spark, args.requests), VersionedTable(spark, args.table), args.output
    )


@_register_command("update", "--requests", "--table", "--output")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Apply update requests to the orders table and write validation results to the output."""
    bulk_update(
        lake_scan(spark, args.requests), VersionedTable(spark, args.table), args.output
    )


@_register_command("apply", "--changes", "--table")
def _apply(spark: SparkSession, args: Namespace) -> None:
    """Merge a change log into the orders table."""
    orders = VersionedTable(spark, args.table, ORDERS.source_schema)
    merge_change_log(lake_scan(spark, args.changes), orders)


@_register_command(
    "publish-snapshot",
    "--dump",
    "--dumped-at",
    "--description",
    *_TOPIC_ARGS,
    "--prefix",
)
def _publish_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of a dump as a snapshot record."""
    snapshot_df = lake_scan(spark, args.dump)
    publisher = flow.ChangePublisher(_open_topics(spark, args), args.prefix)
    publisher.publish_snapshot(snapshot_df, args.dumped_at, _load_table_spec(args))


@_register_command(
    "publish",
    "--changes",
    "--checkpoint",
    "--interval",
    "--description",
    *_CAPTURE_ARGS,
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish new change envelopes as flat JSON records, one topic per table."""
    publisher = _build_publisher(spark, args)
    table = _load_table_spec(args)
    await_streams(
        publisher.follow(
            _read_change_stream(spark, args, table),
            args.checkpoint,
            args.interval,
            table,
        )
    )


@_register_command(
    "onboard", "--tables", "--data", "--dumped-at", *_TOPIC_ARGS, "--prefix", "--output"
)
def _onboard(spark: SparkSession, args: Namespace) -> None:
    """Publish each configured table's snapshot to its topic and ingest it into its own lake."""
    snapshots = {
        table: lake_scan(spark, f"{args.data}/{table.name}.parquet")
        for table in _load_table_specs(args)
    }
    publisher = flow.ChangePublisher(_open_topics(spark, args), args.prefix)
    flow.onboard_tables(publisher, snapshots, args.dumped_at, args.output)


@_register_command(
    "ingest",
    *(*_TOPIC_ARGS, "--prefix", "--lake", "--checkpoint"),
    *("--start", "--interval", "--with-metadata", "--tables"),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append change records to a Parquet lake with exactly-once semantics."""
    locations = (_open_topics(spark, args), args.lake, args.checkpoint)
    options = {
        name: vars(args)[name]
        for name in ("prefix", "start", "interval", "with_metadata")
    }
    if args.tables:
        await_streams(
            *ingest.start_table_ingests(*locations, _load_table_specs(args), **options)
        )
    else:
        await_streams(ingest.start_ingest(*locations, **options))


@_register_command("land", *_TOPIC_ARGS, "--lake", "--checkpoint", "--interval")
def _land(spark: SparkSession, args: Namespace) -> None:
    """Stream the orders topic into a recoverable lake, using any existing or new checkpoint."""
    records = _open_topics(spark, args).stream(ORDERS_TOPIC)
    await_streams(
        RecoverableLake(spark, args.lake).start(records, args.checkpoint, args.interval)
    )


@_register_command("recover", *_TOPIC_ARGS, "--lake", "--save")
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Report and backfill the records missing from a recoverable lake, per topic partition."""
    records = _open_topics(spark, args).read(ORDERS_TOPIC)
    _save_or_show(RecoverableLake(spark, args.lake).recover(records), args)


@_register_command("load-landed", "--lake", "--warehouse")
def _load_landed(spark: SparkSession, args: Namespace) -> None:
    """Append rows added to a recoverable lake since the last run to the fact table."""
    RecoverableLake(spark, args.lake).load(_open_parquet_warehouse(spark, args))


@_register_command("purge-landed", *_TOPIC_ARGS, "--lake", "--warehouse", "--save")
def _purge_landed(spark: SparkSession, args: Namespace) -> None:
    """Permanently remove deleted orders from a recoverable lake and the fact table."""
    records = _open_topics(spark, args).read(ORDERS_TOPIC)
    warehouse = _open_parquet_warehouse(spark, args)
    _save_or_show(RecoverableLake(spark, args.lake).purge(records, warehouse), args)


@_register_command("load", "--lake", *_WAREHOUSE_ARGS, "--retries", "--retry-seconds")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Run one scheduled load: append lake rows newer than the fact table's high-water mark."""
    retry = load.Retry(args.retries, timedelta(seconds=args.retry_seconds))
    load.scheduled_load(lambda: _lake(spark, args), _open_warehouse(spark, args), retry)


@_register_command(
    "cold-start",
    *("--dump", "--dumped-at", "--changes", *_CAPTURE_ARGS),
    *("--lake", "--checkpoint", *_WAREHOUSE_ARGS),
)
def _cold_start(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the topic, lake and warehouse from a dump, then process its change log."""
    snapshot_df = lake_scan(spark, args.dump)
    changes_df = lake_scan(spark, args.changes)
    publisher = _build_publisher(spark, args)
    warehouse = _open_warehouse(spark, args)
    flow.cold_start(
        snapshot_df,
        args.dumped_at,
        changes_df,
        publisher,
        args.lake,
        args.checkpoint,
        warehouse,
    )


@_register_command("refresh", "--lake", "--warehouse")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Create or extend the dimensions from the lake, then load the facts."""
    warehouse = _open_parquet_warehouse(spark, args)
    load.create_status_dimension(warehouse)
    load.refresh_star_schema(_lake(spark, args), warehouse)


@_register_command("upsert", "--lake", "--warehouse")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert recently changed orders into the fact table."""
    maintenance.upsert_facts(_lake(spark, args), _open_parquet_warehouse(spark, args))


@_register_command("backfill", "--lake", *_WAREHOUSE_ARGS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill late-arriving orders skipped by the high-water mark."""
    maintenance.backfill_late_orders(_lake(spark, args), _open_warehouse(spark, args))


@_register_command("reload", "--lake", "--warehouse", "--since", "--until")
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the facts for a date range from the lake."""
    warehouse = _open_parquet_warehouse(spark, args)
    maintenance.reload_range(_lake(spark, args), warehouse, args.since, args.until)


@_register_command("repair-keys", "--lake", "--warehouse")
def _repair_keys(spark: SparkSession, args: Namespace) -> None:
    """Re-resolve null and dangling foreign keys in the fact table."""
    maintenance.repair_fact_keys(
        _lake(spark, args), _open_parquet_warehouse(spark, args)
    )


@_register_command("export", *_WAREHOUSE_ARGS, "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as one denormalized table in monthly JSON files."""
    maintenance.export_warehouse(_open_warehouse(spark, args), args.output)


@_register_command("compact", "--lake", "--output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the lake, partitioned by order date, without exact duplicates."""
    lake_care.compact_lake(_lake(spark, args), args.output)


@_register_command("catch-up", *_TOPIC_ARGS, "--table")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Append missing rows from the orders topic to a versioned lake."""
    lake = VersionedTable(spark, args.table, ORDERS.lake_schema)
    lake_care.catch_up_lake(_open_topics(spark, args).read(ORDERS_TOPIC), lake)


@_register_command("replay", "--source", "--table")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Append to a versioned table those of the dead letters at the source that can be repaired."""
    lake_care.replay_dead_letters(
        lake_scan(spark, args.source), VersionedTable(spark, args.table)
    )


@_register_command("purge", *_TOPIC_ARGS, "--table", "--save")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Remove deleted orders from a versioned lake or fact table."""
    targets = {"table": VersionedTable(spark, args.table)}
    _save_or_show(
        lake_care.purge_deleted(_open_topics(spark, args).read(ORDERS_TOPIC), targets),
        args,
    )


@_register_command("stream", "job", *_TOPIC_ARGS, *_TABLE_JOB_ARGS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that maintains a table from topics."""
    job_cls, topic_names = _TOPIC_JOBS[args.job]
    _run_stream_job(
        job_cls(spark, args.output),
        _open_topics(spark, args).stream(*topic_names),
        args,
    )


@_register_command("stream-facts", *_TOPIC_ARGS, *_WAREHOUSE_ARGS, *_TABLE_JOB_ARGS)
def _stream_facts(spark: SparkSession, args: Namespace) -> None:
    """Stream the orders topic directly into a lake and the fact table."""
    job = facts.DirectFactLoad(spark, args.output, *_open_star_schema(spark, args))
    _run_stream_job(job, _open_topics(spark, args).stream(ORDERS_TOPIC), args)


@_register_command("load-new-files", "--lake", *_WAREHOUSE_ARGS, "--output")
def _load_new_files(spark: SparkSession, args: Namespace) -> None:
    """Load the lake files added since the last run into the fact table."""
    job = facts.TriggeredFactLoad(spark, args.output, *_open_star_schema(spark, args))
    job.catch_up(file_stream(spark, args.lake, ORDERS.lake_schema))


@_register_command("stream-sessions", "--lake", *_TABLE_JOB_ARGS)
def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Update user purchase sessions as new lake files arrive."""
    _run_stream_job(
        UserSessions(spark, args.output),
        file_stream(spark, args.lake, ORDERS.lake_schema),
        args,
    )


@_register_command("stream-totals", "--dump", "--changes", *_TABLE_JOB_ARGS)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain totals per product and status from the change log."""
    job = totals.LiveTotals(spark, args.output)
    job.seed(lake_scan(spark, args.dump))
    _run_stream_job(job, _read_change_stream(spark, args), args)


@_register_command(
    "stream-products", "--dump", "--changes", "--product-changes", *_TABLE_JOB_ARGS
)
def _stream_products(spark: SparkSession, args: Namespace) -> None:
    """Maintain a joined view of orders and products from their change logs."""
    job = OrderProductView(spark, args.output)
    job.seed(lake_scan(spark, args.dump))
    product_changes_df = file_stream(
        spark, args.product_changes, envelope_schema(PRODUCTS)
    )
    _run_stream_job(
        job, job.changes(_read_change_stream(spark, args), product_changes_df), args
    )


@_register_command("stream-alerts", "--changes", *_TABLE_JOB_ARGS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain alerts for stuck orders from the change log."""
    _run_stream_job(
        StuckOrders(spark, args.output), _read_change_stream(spark, args), args
    )


def _run_stream_job(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    await_streams(job.start(stream_df, interval=args.interval))
    _save_or_show(job.result(), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


@_register_command("query", "name", "--data", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of tables."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query named {args.name!r}")
    _save_or_show(query(spark, args.data), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changeflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(build_session(f"changeflow {args.command}"), args)
