import pytest

from fleetpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetpulse.llm.licenses import NoticeFinder, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    create_df,
    with_conflicting_columns,
)


def licenses(text, **finder_options):
    return [notice.license for notice in NoticeFinder(**finder_options).find(text)]


def test_distinguishes_similar_templates_embedded_in_text():
    generator = ZipfTextGenerator(1)
    finder = NoticeFinder()
    for template in TEMPLATES * 3:
        prefix = f"{generator.lines(12)}\n"
        [notice] = finder.find(f"{prefix}{template.text}\n{generator.lines(12)}")
        assert (notice.license, notice.missing, notice.added) == (
            template.license,
            [],
            [],
        )
        assert (notice.start, notice.end) == (
            len(prefix),
            len(prefix + template.text.rstrip(".")),
        )


def test_detects_short_notice_regardless_of_surrounding_text():
    generator = ZipfTextGenerator(4)
    finder = NoticeFinder()
    for i in range(800):
        text = (
            f"{generator.lines(i % 7)}\nAll rights reserved.\n{generator.lines(i % 5)}"
        )
        assert len(finder.find(text)) == 1


def test_ignores_formatting_and_reports_wording_differences():
    text = "# RELEASED UNDER THE\n# Apache Software Licence, v2.0\n"
    [notice] = NoticeFinder().find(text)
    assert (notice.license, notice.missing, notice.added) == (
        "Apache-2.0",
        [],
        ["software"],
    )
    assert text[notice.start : notice.end] == text[2:-1]


@pytest.mark.parametrize(
    "text",
    [
        "This work is not licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 2.5.",
        "Released under the Example License.",
        "He lost his driving license and asked for permission to walk.",
    ],
)
def test_ignores_negated_unknown_and_unrelated_license_mentions(text):
    assert licenses(text) == []


def test_detects_each_adjacent_notice_once():
    notice_pair = "Released under the MIT License. Licensed under CC BY-SA 4.0.\n"
    assert licenses(notice_pair * 120) == ["MIT", "CC-BY-SA-4.0"] * 120


def test_supports_custom_templates_and_cues():
    # Fictional license notice used only in this test.
    custom_template = LicenseTemplate(
        "LicenseRef-House", "For the eyes of the Example Society only."
    )
    text = (
        f"{ZipfTextGenerator(2).lines(5)} {custom_template.text} All rights reserved."
    )
    assert licenses(text, templates=[custom_template], cues=["example society"]) == [
        custom_template.license
    ]


def test_scan_returns_licenses_for_every_row(spark):
    long_text = f"{ZipfTextGenerator(3).lines(50) * 400}\nAll rights\nreserved. Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(20, "Licensed under CC BY-NC 4.0.")] * 2,
    ]
    scanned_rows = scan_licenses(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert [row.doc_id for row in scanned_rows] == [doc_id for doc_id, _ in rows]
    expected = [*[[]] * len(EDGE_CASE_TEXTS), ["LicenseRef-All-Rights-Reserved", "MIT"]]
    assert [row.licenses for row in scanned_rows] == [
        *expected,
        *[["CC-BY-NC-4.0"]] * 2,
    ]
    assert scan_licenses(create_df(spark, [])).isEmpty()
