"""Multi-column expressions and helpers for building small DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import StructType

SUM_DECIMAL_TYPE = "decimal(38,2)"


def is_distinct_from(left: Column, right: Column | str) -> Column:
    """Test for null-safe inequality (SQL ``IS DISTINCT FROM``). The result is never null."""
    return ~left.eqNullSafe(right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*column_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as an array, in input order."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*labels)).cast("array<string>")


def true_condition_names_csv(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *labels), lit(""))


def struct_fields(
    struct: Column | str, field_names: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Extract the given struct fields as columns. A null struct yields null fields."""
    struct = col(struct) if isinstance(struct, str) else struct
    return [struct[name].alias(prefix + name) for name in field_names]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null."""
    return coalesce(F.sum(value), lit(0))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def enumerate_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with each ``name`` and its zero-based ``position`` in the list."""
    indexed_names = posexplode(lit(list(names))).alias("position", "name")
    return spark.range(1, numPartitions=1).select(indexed_names)
