"""Detect schema drift from the fields and JSON types observed in topic records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    json_object_keys,
    row_number,
)
from pyspark.sql.types import StructType

from changeflow.functions.rows import any_of, all_not_null
from changeflow.functions.wire import (
    member_text,
    member_type,
    parse_json,
    within_parser_limits,
)
from changeflow.operators.decode import record_text, with_json_members


def explode_fields(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each top-level field into a row with ``field_name``, ``json_type`` and ``text``."""
    fields = with_json_members(records).select(
        *keep, explode("members").alias("field_name", "member")
    )
    member = col("member")
    member_cols = member_type(member).alias("json_type"), member_text(member).alias(
        "text"
    )
    return fields.select(*keep, "field_name", *member_cols)


def _aggregate_occurrences(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )


def _merge_occurrences(occurrences: DataFrame, *keys: Column | str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def schema_history(
    records: DataFrame, declared_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report when and how often each top-level field appears in each topic, including as null.

    Records are pre-aggregated by field list, since a topic has only a few distinct lists.

    Args:
        records: Topic records. Records that are not JSON objects are skipped.
        declared_fields: Fields read during ingestion, keyed by topic.
    """
    objects = (
        records.withColumn("text", record_text())
        .withColumn("object", parse_json(col("text"), StructType()))
        .where(all_not_null("object"))
    )
    field_names = coalesce(
        *map(json_object_keys, ("text", within_parser_limits(col("text"))))
    )
    schema_stats = _aggregate_occurrences(objects, "topic", field_names.alias("names"))
    fields = schema_stats.withColumn("field_name", explode(array_distinct("names")))
    is_declared = any_of(
        (col("topic") == topic) & col("field_name").isin(*columns)
        for topic, columns in declared_fields.items()
    )
    return _merge_occurrences(fields, "topic", "field_name").withColumn(
        "declared", is_declared
    )


def field_type_drift(records: DataFrame) -> DataFrame:
    """Return fields observed with multiple JSON types, with occurrence statistics per type."""
    values = explode_fields(records, keep=["topic", "record_ts"]).where(
        all_not_null("json_type")
    )
    type_stats = _aggregate_occurrences(values, "topic", "field_name", "json_type")
    field_window = Window.partitionBy("topic", "field_name")
    frequency_window = field_window.orderBy(desc("record_count"), "json_type")
    ranked = type_stats.withColumns(
        {
            "is_usual": row_number().over(frequency_window) == 1,
            "type_count": count("*").over(field_window),
        }
    )
    return ranked.where(col("type_count") > 1).drop("type_count")
