"""Tests for all operators and stages on nulls, duplicates, column collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from changeflow.llm import bpe, quality, queries
from changeflow.llm.boilerplate import remove_boilerplate
from changeflow.llm.chunked import tokenizer_file
from changeflow.llm.licenses import scan_licenses
from changeflow.llm.mixing import MarginalTarget, sample_to_targets
from changeflow.llm.near_duplicates import find_near_duplicates
from changeflow.llm.sanitising import sanitise
from changeflow.llm.substrings import remove_repeated_passages
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA

OPERATORS = {
    "sanitise": (sanitise, "spans"),
    "encode": (
        lambda docs: bpe.round_trip(docs, tokenizer_file(queries.WORD_VOCABULARY)),
        "ids",
    ),
    "mix": (
        lambda docs: sample_to_targets(
            docs, [MarginalTarget("source")], 0.5, "n_chars"
        ),
        "kept",
    ),
    "near_duplicates": (find_near_duplicates, "kept"),
    "passages": (remove_repeated_passages, "n_words"),
    "boilerplate": (remove_boilerplate, "n_lines"),
    "quality": (quality.evaluate_rules, "n_words"),
    "licenses": (scan_licenses, "findings"),
}
PASSTHROUGH_COLUMNS = [
    "text_hash",
    "_text_hash",
    "_result",
    "row",
    "others",
    "document",
    "value_0",
    "a.b`c",
]
# The email address is fictitious.
SENTENCE = (
    "Please write to ann@mail.example about any of the plain words in this sentence."
)


@pytest.fixture(params=["odd rows", "no rows"])
def docs(spark, request):
    rows = [
        (doc_id, text, None, "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, SENTENCE, "en", None, 79)] * 2 + [
        (None, SENTENCE, "en", "web", 79),
        (None,) * 5,
    ]
    df = create_df(spark, SCHEMA, rows if request.param == "odd rows" else [])
    output_cols = sorted({output_col.upper() for _, output_col in OPERATORS.values()})
    return df.select(
        "*", *[lit("mine").alias(name) for name in PASSTHROUGH_COLUMNS + output_cols]
    )


def values(df, columns):
    indices = [df.columns.index(column) for column in columns]
    return Counter(tuple(row[index] for index in indices) for row in collect_tuples(df))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(docs, name):
    operator, output_col = OPERATORS[name]
    result_df = operator(docs)
    preserved_cols = ["doc_id", "lang", "source", *PASSTHROUGH_COLUMNS]
    assert values(result_df, preserved_cols) == values(docs, preserved_cols)
    assert [
        dtype != "string"
        for column, dtype in result_df.dtypes
        if column.lower() == output_col
    ] == [True]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, docs, name, stage):
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    columns = [column for column in docs.columns if column != "n_chars"]
    input_counts = values(docs, columns)
    output_counts = values(result_df, columns)
    if name == "quality_rules":
        assert output_counts == {
            row: count for row, count in input_counts.items() if row[1] == SENTENCE
        }
    else:
        assert (
            output_counts <= input_counts
            if name == "source_mixing"
            else output_counts == input_counts
        )


def test_final_stage_encodes_every_row(spark, docs):
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, "")
    assert values(encoded_df, ["doc_id"]) == values(docs, ["doc_id"])
