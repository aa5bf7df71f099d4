"""Test license notice detection and inheritance from the nearest license file. All files are synthetic."""

import re
import textwrap

from rosterlake.llm import licenses
from rosterlake.llm.license_templates import TEMPLATES
from rosterlake.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def format_as_comment(text):
    return textwrap.fill(text, 72, initial_indent=" * ", subsequent_indent=" * ")


def test_classifies_license_notices(corpus):
    cases = [
        *[
            (
                license_id,
                f"/* Copyright 2019 Jo Example\n *\n{format_as_comment(text)}\n */\nint x;",
            )
            for license_id, text in TEMPLATES
        ],
        ("MIT", f"{generate_text(1, 100_000)}\n{MIT}\n{generate_text(2, 50)}"),
        ("MIT", f"{generate_text(3, 80)}. {MIT} {generate_text(4, 80)}."),
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("Apache-2.0", f"All rights reserved.\n{APACHE}"),
        (
            None,
            "She lost her driving licence, and with it the permission to drive under the bridge.",
        ),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    files_df = corpus(
        [(doc_id, f"r/{doc_id}.c", text) for doc_id, (_, text) in enumerate(cases)],
        FILES_SCHEMA,
    )
    assert collect_sorted_rows(scan_licenses(files_df), "doc_id", "license") == [
        (doc_id, license_id) for doc_id, (license_id, _) in enumerate(cases)
    ]


def test_inherits_from_nearest_license_file(corpus):
    cases = [
        (1, "a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        (2, "a/x.py", "pass", "MIT", "inherited", "a/LICENSE"),
        (2, "a/x.py", "pass", "MIT", "inherited", "a/LICENSE"),
        (3, "a/b/COPYING.txt", APACHE, "Apache-2.0", "license_file", "a/b/COPYING.txt"),
        (4, "a/b/license.md", APACHE, "Apache-2.0", "license_file", "a/b/license.md"),
        (5, "/a/./b//c/d/y.py", None, "Apache-2.0", "inherited", "a/b/COPYING.txt"),
        (6, "a/b/z.py", f"# {MIT}", "MIT", "header", "a/b/z.py"),
        (7, "a/bb/license.py", "", "MIT", "inherited", "a/LICENSE"),
        (
            8,
            "a/own/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "a/own/LICENSE",
        ),
        (9, "a/own/w.py", "pass", "NOASSERTION", "inherited", "a/own/LICENSE"),
        (10, "other/v.py", "pass", None, None, None),
        (11, None, "pass", None, None, None),
        (12, None, MIT, "MIT", "header", None),
        (13, "", "pass", None, None, None),
        (14, "void/LICENSE", None, "NOASSERTION", "license_file", "void/LICENSE"),
        (None, "a/u.py", "pass", "MIT", "inherited", "a/LICENSE"),
    ]
    result = scan_licenses(corpus([case[:3] for case in cases], FILES_SCHEMA))
    assert collect_sorted_rows(result.drop("score")) == sort_rows(
        case[:2] + case[3:] for case in cases
    )


def test_root_license_applies_to_all_files_without_python_udfs_or_cross_joins(
    corpus, monkeypatch
):
    plans = []
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    result = scan_licenses(
        corpus([(1, "LICENSE", MIT), (2, "x", ""), (3, "a/b/x", "")], FILES_SCHEMA)
    )
    assert collect_sorted_rows(result, "license") == [("MIT",)] * 3
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_empty_table(corpus):
    assert scan_licenses(corpus([], FILES_SCHEMA)).collect() == []
