"""Tests that license detection ignores formatting but rejects modified wording."""

import re
import textwrap
from hashlib import sha256
from importlib import resources

import pytest

from kerbtime.llm import queries
from kerbtime.llm.corpus import read_table
from kerbtime.llm.known_licenses import LICENSE_TEXTS, read_licenses
from kerbtime.llm.licenses import scan_licenses
from kerbtime.session import create_literal_df
from tests.llm.support import collect_by_id, with_conflicting_columns, documents, prose

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
# The copyright holders are fictitious.
LICENSE_CASES = {
    "titled": (f"MIT License\n\nCopyright (c) 2019 Some One\n{MIT}", "MIT", ["MIT"]),
    "as a comment": (
        textwrap.indent(f"© 2020 X\n{textwrap.fill(MIT, 31)}", "# "),
        "MIT",
        ["MIT"],
    ),
    "respelled": (MIT.replace("sublicense", "sub-licence").upper(), "MIT", ["MIT"]),
    "reserved": (
        f"Copyright 2001 X\r\nAll rights reserved.\r\n{BSD.replace('HOLDER OR', 'OWNER OR')}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "titled with its id": (f"The MIT License (MIT)\n\n© 2020 X\n{MIT}", "MIT", ["MIT"]),
    "bulleted": (re.sub(r"\d\. ", "  * ", BSD), "BSD-3-Clause", ["BSD-3-Clause"]),
    "lettered and run together": (
        textwrap.fill(
            BSD.replace("1.", "(a)").replace("2.", "b)").replace("3.", "iii."), 40
        ),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "holder named": (
        f"Copyright 2001 X. All\nrights reserved.\n{BSD.replace('the copyright holder', 'X Ltd.')}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "clause added": (
        BSD.replace("\nTHIS SOFT", "\n4. Not for resale.\n\nTHIS SOFT"),
        None,
        [],
    ),
    "standard notice": (
        f"Copyright 2020 X\n{LICENSE_TEXTS['Apache-2.0']}",
        "Apache-2.0",
        ["Apache-2.0"],
    ),
    "version after a stop": (
        "Licensed under GPL v. 2.\n",
        "GPL-2.0-only",
        ["GPL-2.0-only"],
    ),
    "only stops": ("So" + ". " * 200_000, None, []),
    "reworded": (MIT.replace("free of charge", "for a fee"), None, []),
    "extended": (f"{MIT}\nNot for resale.", None, []),
    "mentioned": ("It was never released under the MIT License.", None, []),
    "wrapped notice": (
        "Text.\n\nLicenced under\nCC BY 4.0\n\nMore.",
        None,
        ["CC-BY-4.0"],
    ),
    "two notices": (
        f"SPDX-License-Identifier: MIT\n{prose(200_000, 1)}\nAll rights reserved.",
        None,
        ["LicenseRef-Reserved", "MIT"],
    ),
    "null": (None, None, []),
    "empty": ("", None, []),
}


@pytest.fixture(scope="module")
def findings(spark):
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(LICENSE_CASES.values())]
    results = collect_by_id(
        scan_licenses(with_conflicting_columns(documents(spark, rows * 2)))
    )
    return {name: results[doc_id] for doc_id, name in enumerate(LICENSE_CASES)}


@pytest.mark.parametrize("name", LICENSE_CASES)
def test_detects_expected_licenses(findings, name):
    assert (findings[name].license, findings[name].licenses) == LICENSE_CASES[name][1:]


def test_reports_most_restrictive_kind_and_digest(findings):
    kinds = [findings[name].kind for name in ("titled", "two notices", "null")]
    assert kinds == ["permissive", "proprietary", "unknown"]
    assert findings["as a comment"].digest == findings["respelled"].digest
    assert findings["null"].digest == sha256(b"").hexdigest()


def test_detects_long_licenses_by_full_text(spark):
    license_ids = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "MPL-2.0", "Unlicense"]
    license_ids += ["GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only"]
    license_dir, cases = resources.files("kerbtime.llm") / "license_texts", []
    for license_id in license_ids:
        text = (license_dir / f"{license_id}.txt").read_text(encoding="utf-8")
        # The appended clause is fictitious.
        cases += [
            (textwrap.indent(text.upper(), "# "), license_id),
            (text.partition("END OF TERMS AND CONDITIONS")[0], license_id),
            (f"{text}\nNot for resale.", None),
        ]
    texts, expected = zip(*cases, strict=True)
    actual = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert tuple(actual[doc_id].license for doc_id in range(len(cases))) == expected


def test_custom_catalog_with_ties_and_missing_values(spark):
    rows = [
        ("B", "copyleft", "Ours."),
        ("A", None, "ours"),
        ("C", None, ""),
        (None, None, "ours"),
    ]
    catalog = create_literal_df(spark, rows, "license string, kind string, text string")
    actual = collect_by_id(
        scan_licenses(documents(spark, [(None, "OURS!"), (2, "")]), catalog)
    )
    assert (
        actual[None][2:] == ("A", ["A", "B"], "copyleft") and actual[2].licenses == []
    )
    assert scan_licenses(documents(spark, []), catalog).count() == 0
    assert (
        scan_licenses(documents(spark, [(1, "ours")]), catalog.limit(0))
        .first()
        .licenses
        == []
    )


def test_directory_of_license_texts_extends_catalog(spark, tmp_path):
    # Both license texts are fictitious.
    (tmp_path / "GPL-2.0-only.txt").write_text("Share it.\n\nShare it alike.\n")
    (tmp_path / "House-1.0").write_text("Ask us first.")
    docs = documents(
        spark, [(1, "Share it; share it alike"), (2, "ASK US FIRST"), (3, MIT)]
    )
    actual = collect_by_id(scan_licenses(docs, read_licenses(spark, str(tmp_path))))
    assert {doc_id: (row.license, row.kind) for doc_id, row in actual.items()} == {
        1: ("GPL-2.0-only", "copyleft"),
        2: ("House-1.0", "unknown"),
        3: ("MIT", "permissive"),
    }


def test_detects_every_notice_in_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    expected = read_table(spark, data_dir, "documents").where(
        "text RLIKE 'icense|rights reserved'"
    )
    actual = queries.license_findings(spark, data_dir).where("kind != 'unknown'")
    assert collect_by_id(actual).keys() == collect_by_id(expected).keys() != set()
