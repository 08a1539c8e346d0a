"""Tests for detecting license statements embedded in synthetic text."""

import textwrap

from orderflow.llm import queries
from orderflow.llm.license_templates import LicenseTemplate, standard_templates
from orderflow.llm.licenses import scan_licenses
from tests.llm.corpus import collect_column, make_documents, prose

MIT = standard_templates()[0].text


def scan(spark, texts, **options):
    return collect_column(
        scan_licenses(make_documents(spark, texts), **options), "licenses"
    )


def names(results):
    return [[statement.license for statement in statements] for statements in results]


def test_identifies_each_template_in_line_wrapped_comment(spark):
    templates = standard_templates()
    comments = [
        textwrap.indent(textwrap.fill(template.text), " * ") for template in templates
    ]
    texts = [
        f"{prose(n, 30)}\n{comment}\n{prose(-n, 30)}"
        for n, comment in enumerate(comments)
    ]
    assert names(scan(spark, texts)) == [[template.license] for template in templates]


def test_reports_missing_and_added_words(spark):
    text = "Café. " + MIT.replace("sublicense, ", "").replace(
        "any person", "any friendly person"
    )
    ((match,),) = scan(spark, [text])
    assert (match.missing_words, match.added_words) == (["sublicense"], ["friendly"])
    assert (match.license, match.start, match.end) == ("MIT", 6, len(text) - 1)
    assert match.saved_bytes > 400 and 0.95 < match.similarity < 1


def test_ignores_incidental_mentions_and_materially_changed_licenses(spark):
    texts = [
        "Her driving license was under the seat, with permission.",
        "Released under the Kettle License.",
        "Licensed under the GNU General Public License, version 7.",
        MIT.replace("is hereby", "is not hereby"),
    ]
    assert names(scan(spark, texts)) == [[]] * 4


def test_identifies_short_notices_unless_negated(spark):
    notices = {
        "License: MIT": ["MIT"],
        "Licensed under GPLv3.": ["GPL-3.0"],
        "Distributed under the GNU LGPL v2.1 or later.": ["LGPL-2.1"],
        "Available under the Creative Commons Attribution-ShareAlike License 4.0": [
            "CC-BY-SA-4.0"
        ],
        "This work is dedicated to the public domain.": ["LicenseRef-Public-Domain"],
        "Offered under the terms of the Mozilla Public License, version 2.0": [
            "MPL-2.0"
        ],
        "Licensed under the Apache Software License, Version 1.0": [],
        "Like it or not. Licensed under the MIT License.": ["MIT"],
        "This file is not licensed under the MIT License.": [],
        "It is no longer released under the Apache License, Version 2.0.": [],
        "This photo is not licensed under CC BY-SA 4.0.": [],
    }
    assert names(scan(spark, notices)) == list(notices.values())


def test_finds_all_statements_in_long_text_in_order(spark):
    notices = "All rights reserved. LICENSED UNDER CC BY-NC 4.0.\n" * 20
    text = f"{notices}{prose(1, 20_000)} Released under the MIT licence"
    expected = ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"] * 20 + ["MIT"]
    assert names(scan(spark, [text])) == [expected]


def test_supports_custom_templates_and_cues(spark):
    custom_template = LicenseTemplate(
        "Teapot", "Whoever brews this text must pour a cup for its author."
    )
    assert names(
        scan(
            spark,
            [f"So. {custom_template.text}", MIT],
            templates=[custom_template],
            cues="brews",
        )
    ) == [
        ["Teapot"],
        [],
    ]


def test_finds_all_notices_in_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    markers = (
        "MIT License",
        "Apache License",
        "GNU General",
        "CC BY-NC",
        "rights reserved",
    )
    texts = collect_column(queries.read_table(spark, data_dir, "documents"), "text")
    results = collect_column(queries.license_statements(spark, data_dir), "licenses")
    assert list(map(len, results)) == [sum(map(text.count, markers)) for text in texts]
