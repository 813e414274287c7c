"""End-to-end pipeline tests and checks of queries against their SQL equivalents."""

import random

import pytest

import corpus_pipeline
from changeflow.llm import queries
from changeflow.llm.chunked import load_tokenizer, tokenizer_file
from changeflow.sources.scratch import materialize
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpus import documents, random_words
from tests.sql_comparison import assert_matches_sql


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(17)
    bodies = [" ".join(random_words(rng, 100, 90)) for _ in range(200)]
    sites = [f"site{min(doc_id % 20, 5)}" for doc_id in range(200)]
    rows = [(n, f"{body}\nAccept cookies", sites[n]) for n, body in enumerate(bodies)]
    rows += [(200, "too short", "site0"), (201, f"{bodies[7]} indeed", "site1")]
    rows += [(202 + site, bodies[8], f"site{site}") for site in range(5)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    docs = queries.read_documents(spark, str(tmp_path))
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts_by_stage.append(dict(collect_tuples(docs, "doc_id", "text")))
    assert [set(texts) - set(range(200)) for texts in texts_by_stage] == [
        set(range(201, 207)),
        {201},
        set(),
    ]
    assert texts_by_stage[2] == dict(enumerate(bodies)) | {0: rows[0][1]}

    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    output_rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    for row in output_rows:
        assert row["text"] == texts_by_stage[2][row["doc_id"]] and row[
            "n_chars"
        ] == len(row["text"])
        assert row["ids"] == tokenizer.encode(row["text"], add_special_tokens=False).ids
    largest_site_count = sum(row["source"] == "site5" for row in output_rows)
    assert (
        100 <= len(output_rows) <= 140 and largest_site_count / len(output_rows) < 0.67
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.passage_removal,
        queries.boilerplate_removal,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), query, data_dir)
