"""Batch reads, streaming reads and partitioned writes for Parquet directories."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from changeflow.session import TIMESTAMP_PRUNING_CONF, apply_conf_defaults
from changeflow.sources import files
from changeflow.sources.versioned import VersionedTable


def lake_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """The committed rows at ``path``: plain Parquet, a stream's output or a versioned table."""
    if VersionedTable.is_at(spark, path):
        return VersionedTable(spark, path, schema).read()
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def working_copy(
    spark: SparkSession, source: str, path: str, schema: StructType | None = None
) -> VersionedTable:
    """Start a versioned table at ``path`` with the rows at ``source``, which it never changes.

    The copy shares a plain file or folder, to which nothing may be added afterwards, and the
    parts of a versioned table. A stream's output, or a folder with subfolders, is written anew.
    """
    table = VersionedTable(spark, path, schema or lake_scan(spark, source).schema)
    if VersionedTable.is_at(spark, source):
        table.start_from(VersionedTable(spark, source).locations())
    elif files.find_last_match(spark, f"{source}/{{_spark_metadata,*=*}}"):
        if table.version.number:
            raise FileExistsError(f"there is a table at {path} already")
        table.append(lake_scan(spark, source, schema))
    else:
        table.start_from([source])
    return table


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet directory as a stream, processing each new file once."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    elif VersionedTable.is_at(spark, path):
        raise ValueError(
            f"{path} is a versioned table; only append-only folders can be streamed"
        )
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> DataFrame:
    """Write a new Parquet directory partitioned by ``partition_column`` and read it back."""
    spark = df.sparkSession
    apply_conf_defaults(spark, TIMESTAMP_PRUNING_CONF)
    df.write.partitionBy(partition_column).parquet(path)
    return lake_scan(spark, path, df.schema)


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows to ``verdict=valid`` and ``verdict=quarantined`` below ``path``, in one pass.

    Returns:
        The valid and the quarantined rows, read back.
    """
    verdict = when(is_rejected, "quarantined").otherwise("valid")
    written_df = write_partitioned(df.withColumn("verdict", verdict), "verdict", path)
    is_valid = col("verdict") == "valid"
    return written_df.where(is_valid).drop("verdict"), written_df.where(~is_valid).drop(
        "verdict"
    )
