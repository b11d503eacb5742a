"""Test license detection by matching whole sentences in order. The notices and their authors are synthetic."""

import textwrap

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tradeshelf.llm.license_rules import (
    STANDARD_CATALOGUE,
    LicenseCatalogue,
    LicenseRule,
)
from tradeshelf.llm.licenses import scan_licenses


def make_license_notice(*sentence_names):
    """Build a source code comment from the first variant of each named sentence. Unknown names are used as literal text."""
    text = " ".join(
        STANDARD_CATALOGUE.sentences.get(name, [name])[0] for name in sentence_names
    )
    return (
        "/*\n"
        + textwrap.indent(textwrap.fill(text, 70, break_on_hyphens=False), " * ")
        + "\n */"
    )


def detect_licenses(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    return [row.licenses for row in sorted(scanned_df.collect())]


def test_matches_every_sentence_variant_and_rule(spark):
    variants = [
        (name, text)
        for name, texts in STANDARD_CATALOGUE.sentences.items()
        for text in texts
    ]
    scanned_df = scan_licenses(
        spark.createDataFrame(variants, "name string, text string")
    )
    assert [
        row.text for row in scanned_df.collect() if row.license_sentences != [row.name]
    ] == []
    texts = [
        f"{generate_text(1, 30)}\n{make_license_notice(*rule.sentences)}\n{generate_text(2, 30)}"
        for rule in STANDARD_CATALOGUE.rules
    ]
    assert detect_licenses(spark, texts) == [
        [rule.license] for rule in STANDARD_CATALOGUE.rules
    ]


def test_detects_common_license_statements(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "a line without a stop\nRELEASED UNDER THE MIT LICENCE\nand another": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main": ["GPL-2.0"],
        "Distributed under the terms of the LGPLv2.1.": ["LGPL-2.1"],
        "Copyright (c) 2026 Made Up Ltd, all rights reserved": ["All-Rights-Reserved"],
        "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "This file is not licensed under the MIT License.": [],
        "This file is not\nlicensed under the MIT License.": [],
        "We compared the MIT License with the Apache License, Version 2.0.": [],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_enforces_sentence_order_and_max_gap(spark):
    cases = {
        make_license_notice("mit-notice", "mit-grant"): [],
        make_license_notice("mit-grant"): [],
        make_license_notice("mit-grant", "One more.", "And two.", "mit-notice"): [
            "MIT"
        ],
        make_license_notice(
            "mit-grant", "One more.", "And two.", "And three.", "mit-notice"
        ): [],
        make_license_notice(
            "bsd-grant", "1.", "bsd-source", "2.", "bsd-binary", "3.", "bsd-endorsement"
        ).replace("copyright holder", "Made Up Institute"): ["BSD-3-Clause"],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_supports_custom_catalogue(spark):
    sentences = {"share": ["Share it freely."], "thank": ["Say thanks."]}
    catalogue = LicenseCatalogue(
        sentences,
        [LicenseRule("Thanks-1", ["share", "thank"])],
        {"friendly": ["Thanks-1"]},
    )
    texts = ["Share it freely! Say thanks.", "Say thanks."]
    assert detect_licenses(spark, texts, catalogue=catalogue) == [["Thanks-1"], []]


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    long_sentence = "under no stop\n" * 20_000 + "All rights reserved."
    input_df = with_conflicting_columns(
        documents(spark, [(1, long_sentence), *edge_case_documents()]),
        "license",
        "sequence",
    )
    scanned_df = scan_licenses(input_df)
    actual = normalize_table_rows(
        scanned_df, "license", "license_family", "licenses", "sequence", "`a.b`"
    )
    assert actual[0] == (
        "All-Rights-Reserved",
        "proprietary",
        ["All-Rights-Reserved"],
        "mine",
        "mine",
    )
    assert actual[1:] == [(None, None, [], "mine", "mine")] * len(edge_case_documents())
    assert not any(
        keyword in get_physical_plan(scanned_df)
        for keyword in ("Exchange", "Python", "Arrow")
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
