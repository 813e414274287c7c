"""Tests for license detection. The modified notices are synthetic test data."""

import random
import textwrap
from itertools import pairwise

from changeflow.llm import queries
from changeflow.llm.license_templates import TEMPLATES
from changeflow.llm.licenses import scan_licenses
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_sample_rows

MIT = TEMPLATES[0].wording


def collect_findings(spark, texts):
    rows = collect_tuples(scan_licenses(documents(spark, texts)), "doc_id", "findings")
    return [findings for _, findings in sorted(rows)]


def get_confirmed_licenses(findings):
    return [finding["license"] for finding in findings if finding["is_confirmed"]]


def test_detects_every_template_regardless_of_formatting(spark):
    rng, texts = random.Random(15), []
    for template in TEMPLATES * 10:
        lines = textwrap.wrap(
            " ".join(template.wording.upper().split()), rng.randrange(30, 90)
        )
        prefix, suffix = (
            " ".join(random_words(rng, rng.randrange(400))) for _ in range(2)
        )
        texts.append(f"é😀 {prefix}\n * " + "\n * ".join(lines) + f"\n{suffix}")
    for template, text, findings in zip(
        TEMPLATES * 10, texts, collect_findings(spark, texts)
    ):
        assert get_confirmed_licenses(findings) == [template.license], text
        (finding,) = findings
        assert finding["missing_words"] == finding["added_words"] == []
        matched_text = text[finding["start"] : finding["end"]]
        assert matched_text.split()[0] == template.wording.upper().split()[0]


def test_reports_word_diffs_and_leaves_negated_license_unconfirmed(spark):
    reworded_text = MIT.replace("merge,", "blend,")
    negated_text = MIT.replace("hereby", "hereby not")
    (reworded,), (negated,) = collect_findings(spark, [reworded_text, negated_text])
    assert (reworded["missing_words"], reworded["added_words"]) == (
        ["merge"],
        ["blend"],
    )
    assert (
        reworded["is_confirmed"]
        and not negated["is_confirmed"]
        and negated["added_words"] == ["not"]
    )


def test_reports_modified_short_notice_as_unconfirmed(spark):
    expected = {
        "under the terms of the MIT License": [
            ("MIT", False, [], ["of", "terms", "the"])
        ],
        "Licensed under the CC BY-NC 4.0": [("CC-BY-NC-4.0", False, [], ["the"])],
        "Licensed under CC BY-NC 3.0": [("CC-BY-NC-4.0", False, ["4.0"], [])],
        "My driving licence is under the mat.": [],
    }
    for text, findings in zip(expected, collect_findings(spark, expected), strict=True):
        assert expected[text] == [
            (
                finding["license"],
                finding["is_confirmed"],
                finding["missing_words"],
                sorted(finding["added_words"]),
            )
            for finding in findings
        ]


def test_detects_short_notices_embedded_in_text(spark, data_dir):
    snippets = [row["text"][:700] for row in read_sample_rows(data_dir)[:200]]
    for notice in ("under the MIT License", "under the terms of the MIT License"):
        texts = [f"{prefix} {notice} {suffix}" for prefix, suffix in pairwise(snippets)]
        for text, findings in zip(texts, collect_findings(spark, texts), strict=True):
            assert notice in [
                text[finding["start"] : finding["end"]] for finding in findings
            ]


def test_does_not_confirm_unrelated_mentions_or_other_versions(spark):
    texts = ["My driving licence is under the mat.", "Licensed under CC BY-NC 3.0."]
    texts += ["Licensed under the Apache License, Version 1.1.", *EDGE_CASE_TEXTS]
    texts.append("It is under the GNU General Public License, version 1.")
    assert [
        get_confirmed_licenses(findings) for findings in collect_findings(spark, texts)
    ] == [[]] * len(texts)


def test_reports_each_notice_once_in_long_document(spark):
    templates = random.Random(16).choices(TEMPLATES, k=150)
    text = "filler " * 30_000 + "\n\n".join(template.wording for template in templates)
    (findings,) = collect_findings(spark, [text])
    assert get_confirmed_licenses(findings) == [
        template.license for template in templates
    ]


def test_detects_notices_in_sample_corpus(spark, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "under the MIT License.",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for name, notice in notices.items() if notice in row["text"]
        )
        for row in read_sample_rows(data_dir)
    }
    assert (
        dict(
            collect_tuples(
                queries.license_findings(spark, data_dir), "doc_id", "licenses"
            )
        )
        == expected
    )
