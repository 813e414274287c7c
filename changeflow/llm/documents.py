"""Helpers for building document keys and joining results back to documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

# Join key for intermediate results. Including the text hash ensures that rows with a null or
# duplicate id still get the results for their own text.
DOCUMENT_KEY = ("doc_id", "text_hash")
# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def document_key() -> list[Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents and add columns derived from the matching row.

    Args:
        docs: The input documents.
        results: At most one row per ``DOCUMENT_KEY``.
        build_columns: Builds the new columns from the matching row, passed as a struct that is
            null for unmatched documents.
    """
    hash_name = unique_column_name(docs, "_text_hash")
    result_name = unique_column_name(docs, "_result")
    doc_id, text_hash = document_key()
    result = col(result_name)
    joined = docs.withColumn(hash_name, text_hash).join(
        results.select(struct("*").alias(result_name)),
        doc_id.eqNullSafe(result["doc_id"]) & (col(hash_name) == result["text_hash"]),
        "left",
    )
    return joined.withColumns(dict(build_columns(result))).drop(hash_name, result_name)


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in [0, 1) that is deterministic across runs."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
