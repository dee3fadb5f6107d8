from __future__ import annotations

import random
import re
from dataclasses import astuple

import pytest

from reviewsieve.llm import queries
from reviewsieve.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
    load_templates,
)
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_table,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower_ascii, generate_text


def tokenize(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text).decode())


def compute_expected_license_matches(
    text: str | None, templates, threshold_tenths: int = 8, stride: int = 32
) -> tuple:
    """Return the word count and license matches, comparing every block with every template by brute force."""
    words, matches = tokenize(text), set()
    for template_index, template in enumerate(templates):
        template_words = tokenize(template.text)
        if template.phrase:
            positions = [
                start
                for start in range(len(words))
                if words[start : start + len(template_words)] == template_words
            ]
            matches.update(
                (
                    start,
                    start + len(template_words),
                    template.label,
                    True,
                    1.0,
                    template_index,
                )
                for start in positions
            )
            continue
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride]
            overlap = len(set(template_words) & set(block))
            template_size = len(set(template_words))
            if 10 * overlap >= threshold_tenths * template_size:
                matches.add(
                    (
                        start,
                        start + len(block),
                        template.label,
                        False,
                        overlap / template_size,
                        template_index,
                    )
                )
    return len(words), tuple(sorted(matches))


def collect_scan_results(result) -> list[tuple]:
    return [
        (doc_id, word_count, tuple(tuple(match.values()) for match in matches))
        for doc_id, word_count, matches in collect_rows(result)
    ]


def test_query_matches_brute_force(spark, larger_sample_dir):
    expected = []
    for doc_id, text, *_ in read_table(larger_sample_dir, "documents"):
        word_count, matches = compute_expected_license_matches(text, TEMPLATES)
        base_matches = [match for match in matches if match[5] < 3]
        labels = [
            ",".join(sorted({match[2] for match in group}))
            for group in (base_matches, matches)
        ]
        positions = (
            (base_matches[0][0], base_matches[-1][0]) if base_matches else (None, None)
        )
        expected.append(
            (
                doc_id,
                word_count,
                len(base_matches),
                *positions,
                *labels,
                max((match[4] for match in matches), default=0.0),
            )
        )
    assert {"mit", "gpl"} <= {row[6] for row in expected}
    result = queries.license_labels(spark, larger_sample_dir)
    assert_same_rows(result, expected)
    assert not any(
        word in get_executed_plan(result) for word in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize("tenths", [5, 8, 10])
def test_filters_keep_every_block_that_meets_threshold(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_words(count: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 31)], k=count)
        )

    templates = [
        LicenseTemplate(f"t{i}", sample_words(rng.randint(1, 8)), phrase=i % 4 == 0)
        for i in range(16)
    ]
    rows = [(doc_id, sample_words(rng.randint(0, 50))) for doc_id in range(200)]
    result = scan_licenses(documents(spark, rows), templates, tenths / 10, stride=8)
    assert_same_rows(
        collect_scan_results(result),
        [
            (n, *compute_expected_license_matches(text, templates, tenths, 8))
            for n, text in rows
        ],
    )


LICENSE_NOTICE_ROWS = [
    (20, f"{generate_text(1, 30)} Under\nthe (MIT) License; cc-by-nc cc_by_nc"),
    (20, f"{generate_text(1, 30)} Under\nthe (MIT) License; cc-by-nc cc_by_nc"),
    (21, "license mit the under, and under the mit licenseé"),
    (
        22,
        f"{generate_text(2, 5000)} Redistribution and use in source or binary form, with or without modification, are "
        "permitted provided that these conditions are met",
    ),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS + LICENSE_NOTICE_ROWS, []])
def test_edge_cases_and_reworded_notices_match_brute_force(spark, rows):
    expected = [
        (row[0], *compute_expected_license_matches(row[1], TEMPLATES)) for row in rows
    ]
    labels = [{match[2] for match in row[2]} for row in expected[-3:]]
    assert not rows or labels == [{"mit", "cc-by-nc"}, set(), {"bsd"}]
    assert_same_rows(
        collect_scan_results(scan_licenses(documents(spark, rows))), expected
    )


def test_long_template_matches_on_an_excerpt(spark):
    license_text = generate_text(7, 100)
    docs = documents(
        spark, [(1, " ".join(license_text.split()[30:70])), (2, generate_text(8, 100))]
    )
    assert [
        bool(row[2])
        for row in sorted(
            collect_rows(scan_licenses(docs, [LicenseTemplate("long", license_text)]))
        )
    ] == [True, False]


def test_distinguishes_licenses_by_name_without_false_positives_on_prose(spark):
    """The sentences are synthetic. The random text samples a third of its words from the templates."""
    expected_labels = {
        "Under the new rules the general public needs a fishing license.": [],
        "All seats are reserved, and guests have no rights to a refund.": [],
        "Released under the GNU Affero General Public License": ["agpl"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    }
    rng = random.Random(1)
    template_words = [word for template in TEMPLATES for word in set(template.words)]
    filler_words = generate_text(1, 2 * len(template_words)).split()
    expected_labels |= {
        " ".join(rng.choices(template_words + filler_words, k=100)): []
        for _ in range(100)
    }
    templates_df = create_df(
        spark,
        [*map(astuple, TEMPLATES), (None, "a", True)],
        "label string, text string, phrase boolean",
    )
    result = scan_licenses(
        documents(spark, list(enumerate(expected_labels))), load_templates(templates_df)
    )
    assert_same_rows(
        result.select("doc_id", "findings.label"), enumerate(expected_labels.values())
    )
