import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from riskloom.llm import queries
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_multiset,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    words = re.findall(r"(?:[^\W_]|(?<=[0-9])\.(?=[0-9]))+", (text or "").lower())
    return [word.removesuffix(".0") for word in words]


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def find_phrase_ends(phrase: list[str], words: list[str]) -> list[int]:
    return [
        end
        for end in range(len(phrase), len(words) + 1)
        if words[end - len(phrase) : end] == phrase
    ]


def matches_license_name(template: LicenseTemplate, words: list[str]) -> bool:
    """Return whether the template's names appear in order and close together.

    Ignore matches that are a prefix of a longer notice with the same `wording`.
    """
    template_words = TEMPLATE_WORDS[template]
    names = [tokenize(name) for name in template.names]
    ends = find_phrase_ends(names[0], words)
    for prev_name, name in pairwise(names):
        max_distance = (
            find_phrase_ends(name, template_words)[0]
            - find_phrase_ends(prev_name, template_words)[0]
            + 3
        )
        ends = [
            end
            for end in find_phrase_ends(name, words)
            if any(len(name) <= end - prev_end <= max_distance for prev_end in ends)
        ]
    variants = (
        TEMPLATE_WORDS[other]
        for other in TEMPLATES
        if other.wording == template.wording
    )
    suffixes = [
        variant[len(template_words) :]
        for variant in variants
        if variant[: len(template_words)] == template_words != variant
    ]
    return any(
        all(words[end : end + len(suffix)] != suffix for suffix in suffixes)
        for end in ends
    )


TEMPLATE_WORDS = {template: tokenize(template.text) for template in TEMPLATES}


def brute_force_matches(rows) -> dict[tuple, float]:
    """Compare each full text with every template and return the best score per matching (doc_id, license)."""
    matches = {}
    shingled_templates = [
        (template, shingles(words)) for template, words in TEMPLATE_WORDS.items()
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(words := tokenize(text))
        for template, template_shingles in shingled_templates:
            score = len(template_shingles & doc_shingles) / len(template_shingles)
            key = (doc_id, template.license)
            if score >= 0.8 and (
                not template.names or matches_license_name(template, words)
            ):
                matches[key] = max(score, matches.get(key, 0))
    return matches


def test_scan_matches_brute_force_for_all_templates_and_offsets(spark):
    rng, rows = random.Random(0), []
    for template in TEMPLATES:
        words = template.text.split()
        commented = "\n * ".join(words).upper()
        edit_index = len(words) - 1 - len(words) // 25
        edited = " ".join([*words[:edit_index], "changed", *words[edit_index + 1 :]])
        for notice in (
            template.text,
            commented,
            edited,
            " ".join(words[: len(words) // 2]),
        ):
            for n_before, n_after in (
                (0, 0),
                (0, 9),
                (rng.randrange(1, 200), 0),
                (6, 30),
                (7, 30),
            ):
                rows.append(
                    (
                        len(rows),
                        f"{generate_prose(len(rows), n_before)} {notice} {generate_prose(-len(rows), n_after)}",
                    )
                )
    matches = (
        LicenseScanner().scan(with_clashing_columns(documents(spark, rows))).collect()
    )
    assert {
        (row.doc_id, row.license): row.containment for row in matches
    } == brute_force_matches(rows)
    verbatim_matches = sorted(tuple(row) for row in matches if row.doc_id % 20 == 0)
    assert verbatim_matches == [
        (20 * i, template.license, 1.0) for i, template in enumerate(TEMPLATES)
    ]


def gnu_header(title: str, version: str) -> str:
    return (
        " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
        f" {title} Public\n * License as published by the Free Software Foundation; either\n * version {version} of"
        " the License, or (at your option) any later version.\n"
    )


def test_labels_realistic_notices_with_license_family_and_version(spark):
    expected = {
        gnu_header("Library General", "2"): ["LGPL-2.0"],
        gnu_header("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu_header("General", "1"): ["GPL-1.0"],
        gnu_header("General", "4"): [],
        gnu_header("General", "2")
        + gnu_header("Lesser General", "3"): ["GPL-2.0", "LGPL-3.0"],
        "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Under the terms of the GNU General Public License version 3.0. 1 copy each.": [
            "GPL-3.0"
        ],
        "Licensed under the GNU General Public License, version 2.5": [],
        "Released under the GPLv2.": ["GPL-2.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause-Clear": ["BSD-3-Clause-Clear"],
        "This project is under the MIT license": ["MIT"],
        'Licensed under the Apache License, Version 2.0 (the "License");': [
            "Apache-2.0"
        ],
        "Photo: CC BY-NC 3.0": ["CC-BY-NC-3.0"],
        "under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic License": [
            "CC-BY-NC-ND-2.5"
        ],
        '<a href="https://creativecommons.org/licenses/by-sa/3.0/de/">': [
            "CC-BY-SA-3.0"
        ],
        "They studied at MIT, where the general public needs a license under the law.": [],
    }
    labelled_df = LicenseScanner().label(
        with_clashing_columns(documents(spark, [(None, text) for text in expected]))
    )
    assert_clashing_columns_preserved(labelled_df)
    assert dict(labelled_df.select("text", "licenses").collect()) == expected


@pytest.mark.parametrize(
    "lowered", [{}, {"lookupBytes": 0}], ids=["broadcast", "salted"]
)
def test_query_handles_edge_case_rows(spark, odd_dir, limits, lowered):
    limits(**lowered)
    doc_licenses = [
        (row[0], sorted(name for _, name in brute_force_matches([row])))
        for row in read_rows(odd_dir)
    ]
    result = queries.license_notices(spark, odd_dir)
    assert any(licenses for _, licenses in doc_licenses)
    assert collect_multiset(result.drop("containment")) == Counter(
        (doc_id, len(licenses), ",".join(licenses)) for doc_id, licenses in doc_licenses
    )


def test_windows_and_bands_run_in_single_codegen_stage(spark):
    matches_df = LicenseScanner().scan(
        documents(
            spark, [(None, "All rights reserved"), (None, "(all rights reserved)")]
        )
    )
    assert collect_multiset(matches_df) == {(None, "All-Rights-Reserved", 1.0): 1}
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    stage = re.search(r"(\*\(\d+\)) BroadcastHashJoin \[key", plan)[1]
    assert plan.count(f"{stage} Generate explode") == 2 and "Python" not in plan


def test_scattered_shingles_do_not_match(spark):
    parts = ["released under the", "under the MIT", "the MIT license"]
    assert (
        LicenseScanner()
        .scan(documents(spark, [(1, f" {generate_prose(1, 200)} ".join(parts))]))
        .count()
        == 0
    )


def test_short_templates_use_more_bands_and_invalid_templates_raise(spark):
    scanner = LicenseScanner()
    assert (
        1 - 0.75 ** scanner.bands_needed(1) >= 0.9999 and scanner.bands_needed(100) == 1
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScanner([LicenseTemplate("X", "x", "Public domain")]).scan(
            documents(spark, [])
        )
    with pytest.raises(ValueError, match="must stand in its text"):
        LicenseScanner(
            [LicenseTemplate("X", "x", "In the public domain", ("private",))]
        ).scan(documents(spark, []))


def test_empty_input(spark, empty_dir):
    assert queries.license_notices(spark, empty_dir).count() == 0
