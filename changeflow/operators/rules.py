"""Source table constraints and defaults, applied to batches of insert and update requests.

A request has a unique ``request_id``, a wall-clock time ``requested_at``, values for columns of
the table, and ``named_columns``, which distinguishes an explicit null from an omitted column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    char_length,
    col,
    greatest,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from changeflow.functions.rows import any_of, is_distinct_from, true_condition_names
from changeflow.functions.times import wall_clock_micros
from changeflow.operators.ordered import latest_before, number_rows, scan
from changeflow.operators.skew import lookup_join
from changeflow.spec import Field, TableSpec


def has_violations() -> Column:
    """Return whether a checked request violates any constraint."""
    return size("reasons") > 0


def _is_column_specified(name: str) -> Column:
    return array_contains("named_columns", name).eqNullSafe(True)


def violation_conditions(field: Field) -> dict[str, Column]:
    """Return the violation condition for each of a column's constraints, keyed by reason."""
    value = col(field.name)
    label = field.label or field.name
    conditions = {}
    if field.required:
        conditions[f"null_{label}"] = value.isNull()
    if field.allowed:
        conditions[f"bad_{label}"] = ~value.isin(*field.allowed)
    if field.max_length is not None:
        conditions[f"long_{label}"] = char_length(value) > field.max_length
    if isinstance(field.data_type, DecimalType):
        integer_digits = field.data_type.precision - field.data_type.scale
        conditions[f"{label}_range"] = F.abs(value) >= F.expr(f"1e{integer_digits}BD")
    return conditions


def apply_defaults(requests: DataFrame, table: TableSpec) -> DataFrame:
    """Fill columns omitted from an insert with their defaults, preserving explicit nulls."""
    values = {}
    for field in table.fields:
        default = col("requested_at") if field.default_now else lit(field.default)
        values[field.name] = default.cast(field.data_type)
        if field.name in requests.columns:
            specified_value = when(_is_column_specified(field.name), col(field.name))
            values[field.name] = specified_value.otherwise(values[field.name])
    return requests.withColumns(values)


def compute_generated_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    """Compute the generated columns exactly, in a type wide enough to detect overflow."""
    return df.withColumns(
        {
            field.name: F.expr(field.generated)
            for field in table.fields
            if field.generated
        }
    )


def _find_existing_keys(
    requests: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return requested keys that exist, flagged ``in_use``. Small batches avoid a table shuffle."""
    matched_keys = existing.select(key).join(
        requests.select(key).distinct(), key, "left_semi"
    )
    return matched_keys.withColumn("in_use", lit(True))


def check_constraints(
    requests: DataFrame, existing: DataFrame, table: TableSpec
) -> DataFrame:
    """Fill in defaults and generated columns for inserts, and list violations in ``reasons``.

    In addition to the column constraints, a key must not appear in ``existing``
    (``key_exists``) or in an earlier request, valid or not (``key_repeated``).
    """
    key = col(table.key)
    populated = compute_generated_columns(apply_defaults(requests, table), table)
    keyed = populated.where(key.isNotNull())
    key_usage = (
        keyed.groupBy(table.key)
        .agg(F.min("request_id").alias("first_claim"))
        .join(_find_existing_keys(keyed, existing, table.key), table.key, "left")
    )
    # Most requests rely on an auto-increment key, so they can skip the join and its shuffle.
    checked = lookup_join(keyed, key_usage, [table.key]).unionByName(
        populated.where(key.isNull()), allowMissingColumns=True
    )
    rules = {
        name: rule
        for field in table.fields
        for name, rule in violation_conditions(field).items()
    }
    rules["key_exists"] = col("in_use")
    rules["key_repeated"] = col("first_claim") < col("request_id")
    reasons = true_condition_names(rules).alias("reasons")
    return checked.select(
        "request_id", "requested_at", *table.columns, "named_columns", reasons
    )


def assign_ids(
    df: DataFrame, existing: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Assign consecutive keys by ``order_by``, starting after the maximum existing key or at 1."""
    max_id = existing.agg(F.max(key)).first()[0]
    return number_rows(df, order_by, key, first=1 if max_id is None else max_id + 1)


def build_insert_rows(
    valid: DataFrame, existing: DataFrame, table: TableSpec
) -> DataFrame:
    """Convert valid insert requests to table rows, with ``request_id`` as the first column."""
    has_key = col(table.key).isNotNull()
    keys_in_use = existing.select(table.key).union(valid.select(table.key))
    numbered = assign_ids(valid.where(~has_key), keys_in_use, table.key, ["request_id"])
    typed_columns = [col(field.name).cast(field.data_type) for field in table.fields]
    return (
        valid.where(has_key).unionByName(numbered).select("request_id", *typed_columns)
    )


def _updatable_fields(requests: DataFrame, table: TableSpec) -> list[Field]:
    non_key_cols = set(requests.columns) - {table.key}
    return [
        field
        for field in table.fields
        if field.name in non_key_cols and not field.generated
    ]


def check_updates(
    requests: DataFrame, existing: DataFrame, table: TableSpec
) -> DataFrame:
    """Add ``reasons`` to update requests, listing null or unknown keys and invalid values."""
    key = col(table.key)
    rules = {
        "null_key": key.isNull(),
        "unknown_key": key.isNotNull() & col("in_use").isNull(),
    }
    for field in _updatable_fields(requests, table):
        rules |= {
            name: _is_column_specified(field.name) & rule
            for name, rule in violation_conditions(field).items()
        }
    checked = lookup_join(
        requests, _find_existing_keys(requests, existing, table.key), [table.key]
    )
    return checked.select(
        *requests.columns, true_condition_names(rules).alias("reasons")
    )


def apply_updates(existing: DataFrame, valid: DataFrame, table: TableSpec) -> DataFrame:
    """Apply valid updates as if run sequentially by ``requested_at``, then ``request_id``.

    The update timestamp and generated columns are refreshed only when a request changes a value
    the row held at that point. A generated value that overflows its column becomes null.
    """
    typed_columns = {
        field.name: col(field.name).try_cast(field.data_type)
        for field in _updatable_fields(valid, table)
    }
    columns = list(typed_columns)
    updates = _collapse_updates(valid.withColumns(typed_columns), table.key, columns)
    joined = existing.join(updates, table.key, "left")
    # A column's first assignment can only be compared with the stored value after the join.
    first_change_times = [
        when(
            is_distinct_from(col(f"first_{name}.value"), col(name)),
            col(f"first_{name}.requested_at"),
        )
        for name in columns
    ]
    final_values = {
        name: when(col(f"last_{name}").isNull(), col(name)).otherwise(
            col(f"last_{name}.value")
        )
        for name in columns
    }
    changed_at = greatest(col("changed_at"), *first_change_times)
    return touch_updated_at(
        joined.withColumns({"changed_at": changed_at, **final_values}), table
    )


def _collapse_updates(requests: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Aggregate updates per key into each column's first and last assignment.

    ``changed_at`` is the last time an assignment differed from the previous one for its column.
    """
    assignments = {
        name: when(
            _is_column_specified(name),
            struct("requested_at", "request_id", col(name).alias("value")),
        )
        for name in columns
    }
    with_previous = scan(
        requests.withColumn("requested_micros", wall_clock_micros(col("requested_at"))),
        [key],
        ["requested_micros", "request_id"],
        **{
            f"earlier_{name}": latest_before(expr) for name, expr in assignments.items()
        },
    )
    value_changed = any_of(
        _is_column_specified(name)
        & col(f"earlier_{name}").isNotNull()
        & is_distinct_from(col(f"earlier_{name}.value"), col(name))
        for name in columns
    )
    return with_previous.groupBy(key).agg(
        F.max(when(value_changed, col("requested_at"))).alias("changed_at"),
        *[F.min(expr).alias(f"first_{name}") for name, expr in assignments.items()],
        *[F.max(expr).alias(f"last_{name}") for name, expr in assignments.items()],
    )


def touch_updated_at(df: DataFrame, table: TableSpec) -> DataFrame:
    """Refresh the update timestamp and generated columns where ``changed_at`` is not null."""
    changed_at = col("changed_at")
    refreshed = {
        field.name: changed_at for field in table.fields if field.touch_on_update
    }
    for field in table.fields:
        if field.generated:
            refreshed[field.name] = F.expr(field.generated).try_cast(field.data_type)
    return df.withColumns(
        {
            name: when(changed_at.isNull(), col(name)).otherwise(value)
            for name, value in refreshed.items()
        }
    ).select(*table.columns)
