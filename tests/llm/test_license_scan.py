"""Notices found whole, changed and in part, and none in ordinary texts."""

from odd_rows import no_documents, odd_documents

from zonemetrics.llm.license_notices import NOTICES
from zonemetrics.llm.license_scan import NoticeIndex, license_spans


def test_every_notice_is_found_where_it_stands(spark):
    rows = [(i, f"Some words before it.\n{text} And some after.") for i, (_, text) in enumerate(NOTICES)]
    found = {r.doc_id: r for r in license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (license_id, text) in enumerate(NOTICES):
        assert found[i].license_id == license_id and found[i].coverage == 1
        assert rows[i][1][found[i].start_char : found[i].end_char] == text


def test_changed_and_repeated_notices(spark):
    apache = NOTICES[1][1]
    changed = apache.replace("this file", "these two files").replace("agreed to", "agreed")
    rows = [(1, f"{changed} middle {NOTICES[2][1]} end {NOTICES[2][1]}"), (2, apache[: len(apache) // 3]), (3, "The apache of the license in version 2.0")]
    found = [(r.doc_id, r.license_id, r.coverage < 1) for r in license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == [(1, "Apache-2.0", True), (1, "MIT", False), (1, "MIT", False), (2, "Apache-2.0", False)]


def test_licences_are_told_apart_by_name_and_version():
    index = NoticeIndex(NOTICES)
    expected = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "Released under MIT License": ["MIT"],
        "Licensed under the ISC License": ["ISC"],
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Available under the terms of the MIT License.": ["MIT"],
        "License: MIT": ["MIT"],
        "Licensed under Apache-2.0": ["Apache-2.0"],
        "License: unknown": [],
        "Licensed under the Example License": [],
        "Licensed under the Apache License, Version 7.5": [],
    }
    assert {text: [m.license_id for m in index.matches(f"Words before. {text} and after.")] for text in expected} == expected


def test_short_notices_without_a_licence_name():
    index = NoticeIndex([("own", "Copying this text is allowed everywhere")])
    assert [m.matched for m in index.matches("copying this text is permitted everywhere")] == [5]
    assert index.matches("copying that text is permitted everywhere") == []


def test_odd_rows_and_empty_table(spark):
    assert license_spans(odd_documents(spark)).collect() == []
    assert license_spans(no_documents(spark)).collect() == []
