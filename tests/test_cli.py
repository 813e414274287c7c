"""End-to-end CLI tests, from a dump of two orders through to the warehouse."""

import json
from decimal import Decimal

import pytest

from changeflow.cli import main
from changeflow.shop import ORDERS
from changeflow.sources.lake import lake_scan
from tests.helpers import (
    START_TIME,
    assert_rows,
    at,
    append_parquet_file,
    make_change_log,
    create_df,
    make_order,
    records,
    create_test_warehouse,
    collect_tuples,
)


def run(command, base_dir, **options):
    """Run a CLI command, setting each bare --option to the same-named subdirectory of ``base_dir``."""
    argv = []
    for arg in command.split():
        argv += [arg, str(base_dir / arg[2:])] if arg.startswith("--") else [arg]
    for name, value in options.items():
        argv += [f"--{name.replace('_', '-')}", str(value)]
    main(argv)


def test_pipeline_loads_orders_from_dump_into_fact_table(spark, tmp_path):
    pricing = {
        "quantity": 3,
        "price": Decimal("19.99"),
        "total_amount": Decimal("59.97"),
    }
    first_order = make_order(1, status="delivered")
    second_order = make_order(2, payment_method="wallet", **pricing)
    append_parquet_file(
        create_df(spark, ORDERS.source_schema, [first_order, second_order]),
        tmp_path / "dump",
    )
    run("publish-snapshot --dump --topics", tmp_path, dumped_at=START_TIME)
    run("ingest --topics --lake --checkpoint", tmp_path)
    run("refresh --lake --warehouse", tmp_path)

    def read_fact_orders():
        return lake_scan(spark, f"{tmp_path}/warehouse/fact_orders")

    assert_rows(
        read_fact_orders(),
        [
            (1, 1, 2, 20250718, 1, 5.0, 5.0, 4, 1, START_TIME),
            (2, 1, 2, 20250718, 3, 19.99, 59.97, 1, 2, START_TIME),
        ],
    )

    cancelled_order = second_order | {"status": "cancelled", "updated_at": at(hours=2)}
    third_order = make_order(3, created_at=at(hours=1))
    log_df = make_change_log(
        spark, ("u", 2, second_order, cancelled_order), ("c", 3, None, third_order)
    )
    append_parquet_file(log_df, tmp_path / "changes")
    for _ in range(2):
        run("publish --changes --topics", tmp_path, checkpoint=tmp_path / "published")
    run("ingest --topics --lake --checkpoint", tmp_path)
    run("load --lake --warehouse", tmp_path, retries=0)
    assert_rows(
        read_fact_orders().select("order_id", "status_key"), [(1, 4), (2, 1), (3, 1)]
    )

    run("upsert --lake --warehouse", tmp_path)
    assert_rows(
        read_fact_orders().select("order_id", "status_key"), [(1, 4), (2, 5), (3, 1)]
    )

    run("stream replica --topics --output --save", tmp_path)
    for subdir in ("output/rows", "save"):
        replica_df = lake_scan(spark, f"{tmp_path}/{subdir}").select(
            "order_id", "status"
        )
        assert_rows(replica_df, [(1, "delivered"), (2, "cancelled"), (3, "pending")])

    run("stream heartbeat --topics", tmp_path, output=tmp_path / "heartbeat")
    with pytest.raises(ValueError, match="partial rows"):
        lake_scan(spark, f"{tmp_path}/heartbeat/progress")


def test_recovers_from_lost_checkpoint_without_data_loss(spark, tmp_path):
    create_test_warehouse(spark, tmp_path / "warehouse")
    delete_event = {"order_id": 1, "__ts_ms": 1, "__deleted": "true"}
    append_parquet_file(records(spark, [{"order_id": 1}]), tmp_path / "topics")
    run("land --topics --lake", tmp_path, checkpoint=tmp_path / "lost")
    append_parquet_file(
        records(spark, [{"order_id": 2}, delete_event], first_offset=1),
        tmp_path / "topics",
    )
    run("recover --topics --lake --save", tmp_path)
    run("load-landed --lake --warehouse", tmp_path)
    run("purge-landed --topics --lake --warehouse", tmp_path)
    assert collect_tuples(lake_scan(spark, f"{tmp_path}/save")) == [(0, 2, 1, 2)]
    assert collect_tuples(
        lake_scan(spark, f"{tmp_path}/warehouse/fact_orders"), "order_id"
    ) == [(2,)]


def test_dead_letters_can_be_replayed(spark, tmp_path):
    double_encoded = json.dumps(json.dumps({"order_id": 2}))
    append_parquet_file(
        records(spark, [{"order_id": 1}, double_encoded]), tmp_path / "topics"
    )
    run("stream validate --topics --output --save", tmp_path)
    run("replay --table", tmp_path, source=tmp_path / "output" / "records")
    validated_df = lake_scan(spark, f"{tmp_path}/output/records").select(
        "verdict", "order_id"
    )
    assert_rows(validated_df, [("good", 1), ("bad", None)])
    assert collect_tuples(lake_scan(spark, f"{tmp_path}/table"), "order_id") == [(2,)]


def test_applies_change_log_to_copy_without_modifying_source(spark, tmp_path):
    append_parquet_file(
        create_df(spark, ORDERS.source_schema, [make_order(1), make_order(2)]),
        tmp_path / "source",
    )
    append_parquet_file(
        make_change_log(spark, ("d", 1, make_order(1), None)), tmp_path / "changes"
    )
    run("copy --source --table", tmp_path)
    run("apply --changes --table", tmp_path)
    assert collect_tuples(lake_scan(spark, f"{tmp_path}/table"), "order_id") == [(2,)]
    assert lake_scan(spark, f"{tmp_path}/source").count() == 2


def test_new_table_requires_only_a_table_spec(spark, tmp_path):
    fields = [{"name": "sku", "type": "string"}, {"name": "units", "type": "int"}]
    table_spec = {"database": "depot", "name": "stock", "key": "sku", "fields": fields}
    (tmp_path / "tables").write_text(json.dumps([table_spec]))
    stock_df = records(spark, [{"sku": "a", "units": "4"}], topic="shop.depot.stock")
    append_parquet_file(stock_df, tmp_path / "topics")
    run("ingest --topics --lake --checkpoint --tables", tmp_path, prefix="shop")
    assert collect_tuples(lake_scan(spark, f"{tmp_path}/lake/stock")) == [("a", 4)]

    (tmp_path / "description").write_text(json.dumps(table_spec))
    append_parquet_file(
        create_df(spark, "sku string, units int", [("b", 5)]), tmp_path / "dump"
    )
    run(
        "publish-snapshot --dump --description",
        tmp_path,
        topics=tmp_path / "new",
        dumped_at=START_TIME,
    )
    published = collect_tuples(
        spark.read.parquet(f"{tmp_path}/new"), "topic", "record_key"
    )
    assert published == [("ecommerce.depot.stock", b'{"sku":"b"}')]


def test_named_queries_can_be_listed_and_saved(spark, data_dir, tmp_path, capsys):
    main(["queries"])
    assert "topic_summary" in capsys.readouterr().out
    run("query topic_summary --save", tmp_path, data=data_dir)
    assert "record_count" in spark.read.parquet(f"{tmp_path}/save").columns
    with pytest.raises(SystemExit, match="no query named"):
        run("query unheard_of", tmp_path, data=data_dir)
