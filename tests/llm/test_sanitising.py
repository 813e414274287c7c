"""Tests for PII masking and revealing-term redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lower

from changeflow.llm import bloom, entities, queries
from changeflow.llm.documents import document_key
from changeflow.llm.entities import (
    PERSONAL_DATA,
    find_entities,
    locate_matches,
    entity_kind_from_phrases,
)
from changeflow.llm.sanitising import DisclosurePolicy, sanitise
from changeflow.sources.scratch import materialize
from tests.helpers import (
    assert_rows,
    collect_dicts,
    get_physical_plan,
    stage_totals,
    collect_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows


def digits(match):
    return re.sub("[^0-9]", "", match)


def is_card(match):
    values = [
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits(match)))
    ]
    return (
        13 <= len(values) <= 19
        and sum(value // 10 + value % 10 for value in values) % 10 == 0
    )


def find_pii_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_terms(text):
    return [
        (match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)
    ]


def find_revealing_terms(texts):
    term_counts = Counter()
    cooccurrences = defaultdict(Counter)
    for text in texts:
        terms = extract_terms(text)
        term_counts.update(term for term, *_ in terms)
        for kind, start, end in find_pii_spans(text):
            cooccurrences[kind, text[start:end].lower()].update(
                term
                for term, left, right in terms
                if start - 80 <= left
                and right <= end + 80
                and (right < start or end < left)
            )
    priors = {
        entity: terms.total() / term_counts.total()
        for entity, terms in cooccurrences.items()
    }
    return {
        term
        for entity, prior in priors.items()
        for term, joint_count in cooccurrences[entity].items()
        if (min(joint_count, term_counts[term]) + prior) / (term_counts[term] + 1)
        >= prior**0.1
    }


def run_sanitise(spark, texts, *args, **policy_kwargs):
    rows = collect_dicts(
        sanitise(
            documents(spark, texts), *args, policy=DisclosurePolicy(**policy_kwargs)
        )
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def get_spans(row):
    return sorted((span["kind"], span["start"], span["end"]) for span in row["spans"])


def test_entity_spans_match_regex_reference(spark):
    rng = random.Random(4)
    fragments = [
        "a",
        "_",
        "@",
        "x.y",
        ".",
        ".",
        "1",
        "25",
        "256",
        "007",
        " ",
        "-",
        "+",
        "(",
        "😀",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 123456", "1.2.3", "00000000000"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4222222222222",
    ]
    for row, text in zip(run_sanitise(spark, texts, threshold=2), texts, strict=True):
        assert get_spans(row) == sorted(find_pii_spans(text)), text


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        f"{fragment * 300_000} ann@mail.example"
        for fragment in ("a", "7", "1 ", "+1", "\ufeff")
    ]
    texts.append("ann@mail" + ".x" * 100_000)
    expected = [text.split("ann@")[0] + "[EMAIL]" for text in texts]
    rows = run_sanitise(spark, [*texts, "1." * 300_000], threshold=2)
    assert [row["text"] for row in rows] == [*expected, "[IP]." * 75_000]


def test_revealing_terms_are_generalised_or_removed(spark):
    rng = random.Random(5)
    filler = [
        " ".join(random_words(rng, 200, 50)) + " write to the market" for _ in range(60)
    ]
    padding = " ".join(random_words(rng, 60, 50))
    texts = [
        f"Marzipanski Qwilp, write to ann@mail.example {padding} QWILP",
        "the Qwilp Marzipanski ANN@mail.example Onceonly",
        "Qwilp",
    ]
    rows = run_sanitise(spark, texts + filler, threshold=0.8)
    assert [row["text"] for row in rows] == [
        f"mar… , write to [EMAIL] {padding} ",
        "the  mar… [EMAIL] ",
        "",
        *filler,
    ]
    removed_spans = [("removed", 4, 9), ("removed", 39, 47)]
    assert get_spans(rows[1]) == [
        ("email", 22, 38),
        ("generalised", 10, 21),
        *removed_spans,
    ]


def test_redacts_name_cooccurring_with_email_in_single_document(spark):
    texts = ["Qwilp ann@mail.example " * 10, "Zorv bob@mail.example", "filler " * 5000]
    rows = run_sanitise(spark, texts)
    assert [row["text"] for row in rows[:2]] == [" [EMAIL] " * 10, " [EMAIL]"]
    # A single co-occurrence is weaker evidence than ten.
    rows = run_sanitise(spark, texts, threshold=0.95)
    assert [row["text"] for row in rows[:2]] == [" [EMAIL] " * 10, "Zorv [EMAIL]"]


@pytest.mark.parametrize(
    "max_words", [bloom.MAX_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_redacts_revealing_term_in_document_without_entities(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    names = [f"Q{i}" for i in range(40)]
    texts = [f"😀 ask {name}!" for name in names] + ["ask filler " * 5000, None]
    texts += [f"{name} user{name}@mail.example " * 5 for name in names]
    rows = run_sanitise(spark, texts)
    assert [row["text"] for row in rows] == ["😀 ask !"] * 40 + texts[40:42] + [
        " [EMAIL] " * 5
    ] * 40
    assert [get_spans(rows[i]) for i in (0, 40, 41)] == [[("removed", 6, 8)], [], []]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_df = bloom.build_bloom_filter(spark.range(30_000), "id")
    probe_df = spark.range(230_000)
    matched_df = probe_df.join(
        bloom_df, bloom.may_contain(bloom_df["filter"], probe_df["id"]), "semi"
    )
    matched_ids = {value for (value,) in collect_tuples(matched_df)}
    assert matched_ids >= set(range(30_000)) and len(matched_ids) < 30_010


def test_duplicate_rows_are_counted_once(spark):
    rows = [(1, "Qwilp ann@mail.example")] * 10 + [(2, "Qwilp, ann@mail.example")]
    rows += [(None, "ask Qwilp")] * 10 + [(3, "filler " * 5000)]
    row_counts = Counter(
        collect_tuples(sanitise(documents(spark, rows)), "doc_id", "text")
    )
    assert row_counts == {
        (1, " [EMAIL]"): 10,
        (2, ", [EMAIL]"): 1,
        (None, "ask "): 10,
        rows[-1]: 1,
    }


def test_redacts_exactly_the_terms_meeting_threshold(spark, without_broadcast):
    rng = random.Random(6)
    texts = [random_words(rng, 30, 400) for _ in range(150)]
    for words in texts[:40]:
        words[10:13] = [
            f"hint{rng.randrange(9)}",
            "Night Owl",
            f"w{rng.randrange(12)}x",
        ]
    texts = [" ".join(words) for words in texts]

    term_counts = Counter(" ".join(texts).lower().split())
    cooccurrences = Counter()
    for text in texts[:40]:
        start, end = re.search("Night Owl", text).span()
        terms = [m for m in re.finditer(r"\w+", text) if not start <= m.start() < end]
        context_terms = [
            m[0] for m in terms if start - 20 <= m.start() and m.end() <= end + 20
        ]
        cooccurrences.update(context_terms)
    prior = cooccurrences.total() / term_counts.total()
    information_content = -math.log(prior)
    expected = {
        term
        for term, count in cooccurrences.items()
        if math.log((count + prior) / (term_counts[term] + 1))
        >= -0.4 * information_content
    }

    kinds = [entity_kind_from_phrases("project", ["night owl"])]
    rows = run_sanitise(spark, texts, kinds, threshold=0.6, context_chars=20)
    assert len(expected) > 9
    for row, text in zip(rows, texts, strict=True):
        redacted_terms = [
            text[start:end] for kind, start, end in get_spans(row) if kind != "project"
        ]
        assert sorted(redacted_terms) == sorted(
            word for word in text.split() if word in expected
        )


def test_find_entities_does_not_shuffle_text_column(spark):
    docs_df = materialize(documents(spark, ["ann@mail.example"])).select(
        *document_key(), "text"
    )
    plan = get_physical_plan(find_entities(docs_df, PERSONAL_DATA))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("run_matches", [1, 3, 256])
def test_filtered_matches_preserve_offsets_across_chunks(
    spark, monkeypatch, run_matches
):
    monkeypatch.setattr(entities, "RUN_MATCHES", run_matches)
    rng = random.Random(7)
    # Lowercasing İ produces two code points.
    fragments = ["İx ", "X😀", "other, ", "a  "]
    rows = [
        (count, "".join(rng.choices(fragments, k=count)))
        for count in (0, 1, 3, 256, 257, 600)
    ]
    rows += [(None, "a x"), (None, "a x"), (3, "x"), (4, None), rows[-1]]
    docs_df = documents(spark, rows).select(*document_key(), "text")
    matches_df = locate_matches(docs_df, r"\p{L}+", col("match").endswith("x"), lower)
    expected = [
        (doc_id, *match.span(), match[0].lower())
        for doc_id, text in set(rows)
        for match in re.finditer("İ?[xX]", text or "")
    ]
    assert_rows(matches_df.drop("text_hash"), expected)


def test_terms_outside_entity_context_count_toward_prefix_without_being_shuffled(spark):
    long_tail_texts = [
        " ".join(f"qwi{doc_idx}x{pos}" for pos in range(1000)) for doc_idx in range(30)
    ]
    texts = [
        "Qwilp Zorvat ann@mail.example " * 10,
        "ask Qwilp",
        None,
        "",
        *long_tail_texts,
    ]
    with stage_totals(spark) as metrics:
        rows = run_sanitise(spark, texts)
    assert [row["text"] for row in rows] == [
        "qwi…  [EMAIL] " * 10,
        "ask qwi…",
        *texts[2:],
    ]
    assert metrics["shuffled"] < 3000


def test_overlapping_entities_are_both_masked(spark):
    sanitised_df = sanitise(documents(spark, ["é +4222222222222 and id4222222222222!"]))
    assert collect_tuples(sanitised_df, "text") == [("é [PHONE][CARD] and id[CARD]!",)]


def test_sanitised_spans_match_reference_on_sample_corpus(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.sanitised_spans(spark, data_dir))
    }
    revealing_terms = find_revealing_terms(
        document["text"] for document in read_sample_rows(data_dir)
    )
    docs_with_terms = docs_with_terms_only = 0
    for document in read_sample_rows(data_dir):
        row, pii_spans = rows_by_id.pop(document["doc_id"]), find_pii_spans(
            document["text"]
        )
        serialized_pii_spans = ",".join(":".join(map(str, span)) for span in pii_spans)
        assert (
            row["base_sha256"]
            == hashlib.sha256(serialized_pii_spans.encode()).hexdigest()
        )
        assert row["n_card"] == sum(kind == "card" for kind, *_ in pii_spans)
        assert row["spans"].startswith(serialized_pii_spans)
        term_spans = re.findall(
            r":(\d+):(\d+)", row["spans"].removeprefix(serialized_pii_spans)
        )
        assert sorted((int(start), int(end)) for start, end in term_spans) == [
            (left, right)
            for term, left, right in extract_terms(document["text"])
            if term in revealing_terms
            and not any(a <= left and right <= b for _, a, b in pii_spans)
        ]
        docs_with_terms += row["spans"] != serialized_pii_spans
        docs_with_terms_only += bool(term_spans) and not pii_spans
    assert docs_with_terms > docs_with_terms_only > 0 and not rows_by_id
