"""Licences by digests of canonical texts."""

from __future__ import annotations

from importlib import resources

from odd_rows import SCHEMA, odd_documents

from cabindex.llm.licence_lookup import known_digests, licences


def text_of(licence: str) -> str:
    return resources.files("cabindex.llm").joinpath(f"licences/{licence}.txt").read_text("utf-8")


def found_in(spark, texts: list[str]) -> list:
    rows = licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    return sorted(rows, key=lambda r: r.doc_id)


def test_common_licences_are_known(spark):
    ids = ["Apache-2.0", "BSD-2-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    assert [r.licence_id for r in found_in(spark, [text_of(i) for i in ids])] == ids
    known = known_digests(spark)
    assert known.count() == known.select("digest").distinct().count()


def test_usual_notices_are_found(spark):
    gpl = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
    notices = {
        '/* Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file */': ["Apache-2.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "Released under GPL version 2": ["GPL-2.0-only"],
        gpl.format("", "3"): ["GPL-3.0-or-later"],
        gpl.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not": ["MPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "The press is licensed under an old law.": [],
    }
    rows = found_in(spark, ["Some prose.\n" + text for text in notices])
    assert [r.notice_ids for r in rows] == list(notices.values())


def test_layout_and_spelling_do_not_matter(spark):
    mit = text_of("MIT")
    changed = mit.upper().replace("SUBLICENSE", "SUB-LICENCE").replace("<YEAR> <COPYRIGHT HOLDERS>", "2021 Someone")
    texts = [
        mit,
        changed.replace(" ", "\n  ", 20).replace("\n  ", "  "),
        mit + "\nWith one more condition.",
        "Some prose.\n  released under the MIT licence \nAll rights reserved.",
    ]
    found = {r.doc_id: r for r in licences(odd_documents(spark, texts)).where("doc_id >= 10").collect()}
    assert [found[i].licence_id for i in range(10, 14)] == ["MIT", "MIT", None, None]
    assert [found[i].notice_ids for i in range(10, 14)] == [[], [], [], ["MIT"]]


def test_titles_list_marks_and_holders_do_not_matter(spark):
    mit, bsd = text_of("MIT"), text_of("BSD-3-Clause")
    conditions = bsd.split("\n", 1)[1]
    bullets = conditions.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    # Made-up holders.
    texts = {
        "BSD 3-Clause License\n\n" + bsd: "BSD-3-Clause",
        "Copyright Jane Doe 2020\nAll rights reserved.\n" + bullets: "BSD-3-Clause",
        "(c) 2020 Jane Doe\n" + conditions.replace("1. ", "(a) ").replace("2. ", "(b) ").replace("3. ", "(c) "): "BSD-3-Clause",
        mit.replace("MIT License", "The MIT License (MIT)"): "MIT",
        mit.replace("MIT License", "").replace("Copyright (c) <year> <copyright holders>", "Copyright Jane Doe 2020"): "MIT",
        mit.replace("Copyright (c) <year> <copyright holders>", "Copyright © The Doe Authors"): "MIT",
        "BSD 3-Clause License\n\n" + mit + bsd: None,
    }
    assert [r.licence_id for r in found_in(spark, list(texts))] == list(texts.values())


def test_endless_repeats_are_no_trouble(spark):
    title = "Creative Commons Legal Code "
    texts = ["c " * 100_000, "© " * 100_000, "portions " * 100_000 + "copyright 2020", title * 20_000, "MIT License " * 20_000]
    texts += ["licensed under " + "a " * 100_000, "licensed under the mit license or " * 20_000, "1. " * 100_000]
    assert [r.licence_id for r in found_in(spark, texts)][:4] == [None] * 4


def test_every_row_has_a_result(spark):
    documents = odd_documents(spark)
    found = licences(documents)
    assert found.count() == documents.count()
    assert found.where("licence_id is not null or size(notice_ids) > 0").count() == 0
    assert licences(spark.createDataFrame([], SCHEMA)).count() == 0
