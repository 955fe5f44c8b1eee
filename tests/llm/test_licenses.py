"""Tests for license notices, SPDX tags and license expressions. All notices are synthetic."""

import pytest

from cartweave.llm.license_expressions import (
    evaluate_postfix,
    tokenize_expression,
    to_postfix,
)
from cartweave.llm.licenses import scan_licenses
from tests.llm.corpus import documents, edge_case_rows, random_text


def run_license_scan(spark, texts):
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    return [row[0] for row in docs.select(scan_licenses()).collect()]


@pytest.mark.parametrize(
    "expression, restriction, licenses",
    [
        ("mit or gpl-2.0 and agpl-3.0", 0.1, ["mit"]),
        ("(mit or gpl-2.0) and agpl-3.0", 0.7, ["agpl-3.0", "mit"]),
        (
            "agpl-3.0 or gpl-2.0+ with font-exception-2.0",
            0.3,
            ["gpl-2.0+ with font-exception-2.0"],
        ),
        ("((cc-by-nc-sa-4.0)) */", 0.9, ["cc-by-nc-sa-4.0"]),
        ("mit or isc) and more", 0.1, ["isc"]),
        ("licenseref-own\nor mit", 0.8, ["licenseref-own"]),
        ("mitre. see below", 0.8, ["mitre"]),
    ],
)
def test_evaluates_license_expressions(expression, restriction, licenses):
    assert evaluate_postfix(to_postfix(tokenize_expression(expression))) == (
        restriction,
        tuple(licenses),
    )


@pytest.mark.parametrize(
    "tokens",
    [
        "",
        "mit or",
        "and mit",
        "( mit",
        "mit ) or ( isc",
        "mit isc",
        "( a or b ) with c",
    ],
)
def test_rejects_malformed_expressions(tokens):
    with pytest.raises(ValueError):
        to_postfix(tokens.split())


def test_notice_matching_ignores_punctuation_and_requires_whole_words(spark):
    text = "É: CC-BY_NC 4.0.\nAll  RIGHTS\nreserved; acc by, cc byé, cc by"
    (scan,) = run_license_scan(spark, [text])
    assert [tuple(finding) for finding in scan.findings] == [
        (1, "cc by nc", "cc-by-nc"),
        (1, "cc by", "cc-by"),
        (6, "all rights reserved", "reserved"),
    ]
    assert (scan.n_words, scan.expression, scan.restriction) == (
        14,
        "cc-by-nc and reserved",
        1,
    )


def test_evaluates_spdx_tags_and_dual_licensing(spark):
    texts = [
        "é /* SPDX-License-Identifier: (GPL-2.0 WITH Font-exception-2.0) OR MIT */",
        "SPDX-License-Identifier: CC-BY-SA-4.0 OR 0BSD",
        "SPDX-License-Identifier: (MIT OR",
        "Under the GNU General Public License, version 3, or at your option the MIT License.",
        "The GNU Lesser General Public License applies, and so does the MIT License.",
    ]
    scans = run_license_scan(spark, texts)
    assert [finding.label for finding in scans[0].findings] == ["gpl-2.0", "mit"]
    assert [(scan.restriction, scan.to_obey) for scan in scans] == [
        (0.1, ["mit"]),
        (0.0, ["0bsd"]),
        (0.8, ["malformed-tag"]),
        (0.1, ["mit"]),
        (0.4, ["lgpl", "mit"]),
    ]


def test_handles_edge_case_rows(spark):
    *edge_scans, long_scan = run_license_scan(
        spark,
        [*(text for _, text in edge_case_rows()), random_text(0, 50_000) + " cc by"],
    )
    assert [scan.n_words for scan in edge_scans[:4]] == [0, 0, 0, 30_000]
    assert all(tuple(scan)[1:] == ([], None, 0, []) for scan in edge_scans)
    assert long_scan.findings[0].word == 50_000
    assert run_license_scan(spark, []) == []
