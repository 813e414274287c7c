"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default Parquet timestamp type has no statistics, so time filters cannot prune files.
TIMESTAMP_PRUNING_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Decoding a wide table generates methods too large for the JVM to compile unless they are split.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SQL_DEFAULTS = {
    **TIMESTAMP_PRUNING_CONF,
    **CODEGEN_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache all generated code for a job that reruns its plans every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "changeflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``overrides`` and cluster SQL settings take precedence."""
    conf = {**_STARTUP_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    apply_conf_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` to config keys that are not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
