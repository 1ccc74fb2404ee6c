"""Tests for license scanning, using handwritten notices and a brute-force comparison of all texts and templates."""

import random
import textwrap
from itertools import pairwise, product

import pytest

from tallyfold.llm import jobs
from tallyfold.llm.license_templates import MIT, LicenseTemplate, default_templates
from tallyfold.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_column_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_license_variants_without_false_positives(spark):
    license_header = textwrap.indent(
        f"Copyright (c) 2019 Nobody\n{MIT.replace('Software', 'Library', 2)}",
        "# ",
        bool,
    )
    cases = {
        f"import os\n\n{license_header}\n\n{generate_text(1, 900)}": ["MIT"],
        f"{generate_text(2)} RELEASED UNDER THE MIT LICENCE! {generate_text(3)}": [
            "MIT"
        ],
        "Distributed under the GPLv2": ["GPL-2.0"],
        "// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "This work is licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "© 2020 Nobody. All rights reserved. Available under the ISC License": [
            "ISC",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This project is licensed under the terms of the Nobody License": [],
        "She studied at MIT and has a driving license.": [],
    }
    assert collect_column_by_id(
        scan_licenses(documents(spark, list(cases))), "licenses"
    ) == list(cases.values())


def test_every_built_in_template_is_its_own_best_match(spark):
    templates = default_templates()
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, [t.text for t in templates])),
        "doc_id",
        "license",
        "dice",
    )
    assert actual == [
        (doc_id, template.license, 1.0) for doc_id, template in enumerate(templates)
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    vocabulary = generate_text(0, 30).lower().replace(".", "").split()
    template_words = [rng.choices(vocabulary, k=rng.randint(3, 40)) for _ in range(20)]
    templates = [
        LicenseTemplate(f"L{i:02}", " ".join(words))
        for i, words in enumerate([*template_words, template_words[0]])
    ]
    texts = [
        " ".join(
            [w for w in rng.choice(template_words) if rng.random() > 0.08]
            + rng.choices(vocabulary, k=rng.randrange(12))
        )
        for _ in range(200)
    ]

    def find_best_match(text):
        text_bigrams = set(pairwise(text.split()))
        candidates = [
            (set(pairwise(template.text.split())), template.license)
            for template in templates
        ]
        neg_dice, name = min(
            (
                -2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams)),
                name,
            )
            for bigrams, name in candidates
        )
        return (name, -neg_dice) if -neg_dice >= min_dice else (None, None)

    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert 20 < sum(name is not None for _, name, _ in expected) < 200
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, texts), templates, min_dice),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )


def test_detected_licenses_match_notices_in_sample_documents(spark, data_dir):
    lines_per_doc = [
        row["text"].split("\n") for row in read_sample_rows(data_dir, "documents")
    ]
    expected = [
        ",".join(sorted({NOTICES[line] for line in lines if line in NOTICES}))
        for lines in lines_per_doc
    ]
    assert (
        any(expected)
        and collect_column_by_id(jobs.license_scan(spark, data_dir), "licenses")
        == expected
    )


def test_detects_licenses_embedded_in_text_without_blank_lines(spark):
    license_texts = {
        t.license: " ".join(t.text.split())
        for t in default_templates()
        if "\n" in t.text
    }
    cases = [
        (textwrap.fill(text, width, break_long_words=False), name, [name])
        for name, text in license_texts.items()
        for width in (40, 72, 10_000)
    ]
    cases += [
        (
            f"{license_texts['MPL-2.0']}\n{license_texts['MIT']}\n{license_texts['ISC']}",
            "MIT",
            ["ISC", "MIT", "MPL-2.0"],
        ),
        ("Released under\nthe MIT\nLicense", "MIT", ["MIT"]),
        ("Released under\nthe MIT\nLicense\n" * 300, "MIT", ["MIT"]),
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(1, 400)}\nNote\n{text}\n{generate_text(2, 400)}"
            for text, _, _ in cases
        ],
    )
    actual = sorted(
        scan_licenses(docs_df).select("doc_id", "license", "dice", "licenses").collect()
    )
    assert actual == [
        (doc_id, best_match, 1.0, licenses)
        for doc_id, (_, best_match, licenses) in enumerate(cases)
    ]


def test_best_line_span_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = list("abcdefg")
    template_words = [rng.choices(vocabulary, k=rng.randint(5, 25)) for _ in range(6)]
    templates = [
        LicenseTemplate(f"L{i}", " ".join(words))
        for i, words in enumerate(template_words)
    ]

    def generate_document():
        sampled_words = [
            word for word in rng.choice(template_words) if rng.random() > 0.15
        ]
        words = (
            rng.choices(vocabulary, k=20)
            + sampled_words
            + rng.choices(vocabulary, k=20)
        )
        return "".join(word + rng.choice("  \n") for word in words)

    def find_best_match(text):
        lines = text.split("\n")
        matches = [(0, None, None)]
        spans = [
            " ".join(lines[start:end]).split()
            for end in range(len(lines) + 1)
            for start in range(end)
        ]
        for span, template in product(spans, templates):
            span_bigrams = set(pairwise(span))
            template_bigrams = set(pairwise(template.text.split()))
            if (
                dice := 2
                * len(span_bigrams & template_bigrams)
                / (len(span_bigrams) + len(template_bigrams))
            ) >= 0.8:
                matches.append(
                    (
                        -len(span_bigrams & template_bigrams) * dice,
                        template.license,
                        dice,
                    )
                )
        return min(matches)[1:]

    texts = [generate_document() for _ in range(100)]
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert 20 < sum(name is not None for _, name, _ in expected) < 100
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, texts), templates),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )


def test_detects_multi_paragraph_template_in_longer_text(spark):
    terms = "\n\n".join(generate_text(seed, 18) for seed in range(12))
    docs_df = documents(
        spark, [f"{generate_text(50, 400)}\n\n{terms}\n\n{generate_text(51, 400)}"]
    )
    result_df = scan_licenses(docs_df, [LicenseTemplate("Long-1.0", f"\n{terms}\n\n")])
    assert collect_sorted_rows(result_df, "license", "dice") == [("Long-1.0", 1)]
