"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage is materialized as Parquet, so a failure loses at most one stage of work. All but the
last preserve the ``documents`` schema and keep ``n_chars`` consistent with the text.

Every stage processes texts of any length without truncation, accepts nulls in any column, treats
duplicate rows identically, and returns empty output for empty input. Extra columns pass through
regardless of name; only the last stage overwrites those that collide with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from changeflow.llm import bpe, quality
from changeflow.llm.boilerplate import remove_boilerplate
from changeflow.llm.chunked import tokenizer_file
from changeflow.llm.documents import (
    WHITESPACE_CHARS,
    DOCUMENT_KEY,
    column,
    document_key,
)
from changeflow.llm.near_duplicates import find_near_duplicates
from changeflow.llm.queries import WORD_VOCABULARY, sample_mixture, read_documents
from changeflow.sources.scratch import materialize, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty ones."""
    evaluated = quality.evaluate_rules(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        evaluated.where(quality.STANDARD_POLICY.accepts()), docs
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping each only in the first document containing it.

    Documents left blank by this are dropped; documents that were already blank are kept.
    """
    cleaned = remove_boilerplate(
        _pack_passthrough_columns(docs, "source"), keep_first=True
    )
    has_content = (col("n_removed_lines") == 0) | col("text").rlike(
        f"[^{WHITESPACE_CHARS}]"
    )
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return _unpack_passthrough_columns(cleaned.where(has_content), docs).withColumn(
        "n_chars", n_chars
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with the lowest ID in each near-duplicate cluster, and all rows with a null ID."""
    return _unpack_passthrough_columns(
        find_near_duplicates(_pack_passthrough_columns(docs)).where("kept"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture. A null source or language is its own group."""
    join_key = struct(*DOCUMENT_KEY, "source", "lang").alias("identity")
    sampled = sample_mixture(docs).where("kept").select(join_key)
    keyed = docs.select(
        *document_key(), "source", "lang", struct("*").alias("document")
    )
    return (
        keyed.select(join_key, "document")
        .join(sampled, "identity", "semi")
        .select("document.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, the token count and the ``decoded`` text, treating null text as empty."""
    return bpe.round_trip(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select operator inputs and pack non-text columns into ``others`` to avoid name collisions."""
    passthrough = struct(*[column(name) for name in docs.columns if name != "text"])
    return docs.select("doc_id", "text", *required_columns, passthrough.alias("others"))


def _unpack_passthrough_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from ``text`` and the ``others`` struct."""
    passthrough = col("others")
    return packed.select(
        *[c if c == "text" else passthrough[c].alias(c) for c in docs.columns]
    )
