"""Remove boilerplate lines that appear on many sites, such as menus, banners and legal footers.

Raw frequency is a poor signal, since one site may repeat its own header a million times, so lines
are judged by their distinct site count. Each task aggregates a line's sites into a HyperLogLog
sketch, so even the most frequent line costs only a few hundred bytes per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from changeflow.functions.rows import evaluate_once
from changeflow.llm.documents import DOCUMENT_KEY, column, document_key, join_results
from changeflow.operators.skew import lookup_join
from changeflow.sources.scratch import materialize, release

# An estimate is trusted once it is this many standard errors away from the threshold.
STANDARD_ERROR_MARGIN = 6
_LINE_PADDING = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each ``text``.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. Blank lines are kept. All
    null sites count as one site. Every row is kept, even if all its lines are removed, and null
    text stays null. Duplicate rows do not increase site counts and get identical results. Text is
    never truncated, and existing columns with the same names as the outputs are overwritten.

    Args:
        docs: The input documents; may be empty.
        site: The column that identifies a document's site.
        min_sites: The minimum number of distinct sites for a line to count as boilerplate.
        keep_first: Whether to keep each boilerplate line in the lowest-ID document containing it,
            so that one copy of a syndicated article remains. A null ID never counts as the lowest.
        sketch_bits: The base-2 logarithm of the number of registers in a sketch.

    Returns:
        ``docs`` with the cleaned ``text``, its original ``n_lines``, and ``n_removed_lines``.
    """
    lines_df = materialize(_hash_lines(docs, site))
    boilerplate_df = find_boilerplate_lines(lines_df, min_sites, sketch_bits)
    matched_df = lookup_join(lines_df, boilerplate_df, ["line_hash"], "inner")
    if keep_first:
        matched_df = matched_df.where(
            col("doc_id").isNull() | (col("doc_id") > col("first_doc_id"))
        )
    removals_df = materialize(
        matched_df.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("line_nos"))
    )
    release(lines_df, boilerplate_df)
    return join_results(
        docs, removals_df, lambda result: _remove_lines(result["line_nos"])
    )


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with its ``first_doc_id``.

    Args:
        lines_df: One row per line occurrence, with ``line_hash``, ``site_hash`` and ``doc_id``.
        min_sites: The minimum number of distinct sites.
        sketch_bits: The base-2 logarithm of the number of registers in a sketch.
    """
    error_margin = math.ceil(
        min_sites * STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits))
    candidates_df = materialize(
        lines_df.groupBy("line_hash")
        .agg(estimate.alias("estimate"), F.min("doc_id").alias("first_doc_id"))
        .where(col("estimate") >= min_sites - error_margin)
    )
    is_confident = col("estimate") >= min_sites + error_margin
    borderline_df = candidates_df.where(~is_confident).select("line_hash")
    verified_df = (
        lookup_join(lines_df, borderline_df, ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(
            count_distinct("site_hash").alias("sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(col("sites") >= min_sites)
    )
    boilerplate_df = materialize(
        candidates_df.where(is_confident)
        .drop("estimate")
        .unionByName(verified_df.drop("sites"))
    )
    release(candidates_df)
    return boilerplate_df


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    keyed_df = docs.select(
        *document_key(), xxhash64(column(site)).alias("site_hash"), "text"
    )
    lines_df = keyed_df.select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(_LINE_PADDING))
    return lines_df.where(trimmed_line != "").select(
        *DOCUMENT_KEY, "site_hash", "line_no", xxhash64(trimmed_line).alias("line_hash")
    )


def _remove_lines(line_nos: Column) -> dict[str, Column]:
    lines = split("text", "\n")
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
    retained_lines = evaluate_once(
        lines, lambda arr: transform(retained_line_nos, lambda i: arr[i])
    )
    return {
        "text": when(line_nos.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed_lines": coalesce(array_size(line_nos), lit(0)).cast("long"),
    }
