"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and ``embeddings``
(vec_id, embedding). Texts and token ids are returned as digests, so results are cheap to store and
compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from changeflow.llm import bpe, quality
from changeflow.llm.boilerplate import remove_boilerplate
from changeflow.llm.chunked import tokenizer_file
from changeflow.llm.documents import WHITESPACE_CHARS, document_key
from changeflow.llm.entities import PERSONAL_DATA
from changeflow.llm.licenses import scan_licenses
from changeflow.llm.mixing import (
    MarginalTarget,
    sample_to_targets,
    minhash_topic,
    word_count,
)
from changeflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from changeflow.llm.neighbours import NeighbourIndex
from changeflow.llm.sanitising import GENERALISED, REMOVED, sanitise
from changeflow.llm.substrings import longest_shared_passages, remove_repeated_passages
from changeflow.llm.token_files import read_token_files, write_token_files
from changeflow.sources.scratch import materialize, create_session_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
# Temperature sampling downweights large sources and languages; topic proportions are preserved.
MIXTURE = (
    MarginalTarget("source", temperature=1.4),
    MarginalTarget("lang", temperature=1.4),
    MarginalTarget("topic"),
)
MIXTURE_SAMPLE_FRACTION = 0.6


def sanitised_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII and disclosing-term spans, with counts per entity kind."""
    entity_kinds = [kind.name for kind in PERSONAL_DATA]
    all_kinds = [*entity_kinds, GENERALISED, REMOVED]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return sanitise(read_documents(spark, sf_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in entity_kinds
        ],
        _sha256(format_spans(entity_kinds)).alias("base_sha256"),
        format_spans(all_kinds).alias("spans"),
        _sha256(coalesce("text", lit(""))).alias("sanitised_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with the end-of-word BPE vocabulary and hash the results."""
    docs = read_documents(spark, sf_dir)
    return bpe.round_trip(docs, tokenizer_file(WORD_VOCABULARY), packed=True).select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def raked_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's training mixture inclusion probability and whether it was sampled."""
    return sample_mixture(read_documents(spark, sf_dir)).drop("text_hash")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return NeighbourIndex(vectors).nearest(
        vectors.where(col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clustered_docs = find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(threshold=0.85)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document and hash the remaining text."""
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), f"[{WHITESPACE_CHARS}]+", " ")
    )
    return remove_repeated_passages(read_documents(spark, sf_dir), min_words=13).select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def shared_passage_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the length of each document's longest shared passage, to within a factor of two."""
    return longest_shared_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "shared_words"
    )


def boilerplate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources from each document."""
    cleaned_docs = remove_boilerplate(read_documents(spark, sf_dir))
    return cleaned_docs.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether it passes the standard policy."""
    evaluated_docs = quality.apply_policy(
        quality.build_quality_ledger(read_documents(spark, sf_dir))
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.MINIMAL_POLICY.accepts()).alias("base_failed")
    return evaluated_docs.select(
        "doc_id", *metric_columns, base_failed, "kept", "failure_bits", "policy"
    )


def quality_rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much data each quality rule rejects and how much disabling it would recover."""
    return quality.ablate_rules(
        quality.build_quality_ledger(read_documents(spark, sf_dir))
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the evidence for each as JSON."""
    confirmed_licenses = F.filter("findings", lambda finding: finding["is_confirmed"])[
        "license"
    ]
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        array_join(array_sort(array_distinct(confirmed_licenses)), ",").alias(
            "licenses"
        ),
        size("findings").cast("long").alias("n_findings"),
        to_json("findings").alias("findings"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = create_session_folder(spark).path
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    write_token_files(
        read_documents(spark, sf_dir), path, tokenizer_path, END_OF_DOCUMENT
    )
    tokenized_docs = read_token_files(spark, path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Compute word counts and topics in one pass, then sample to the ``MIXTURE`` targets."""
    topic = minhash_topic("text").alias("topic")
    token_count = word_count("text").alias("n_tokens")
    doc_features = materialize(
        docs.select(*document_key(), "source", "lang", topic, token_count)
    )
    return sample_to_targets(doc_features, MIXTURE, MIXTURE_SAMPLE_FRACTION)


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
