"""Test sentence-based license detection. Notices are synthetic and use standard wording."""

from tests.llm.helpers import get_query_plan, generate_text, read_rows, table
from touchline.llm import queries
from touchline.llm.licenses import scan_licenses

ONE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

BSD_TEXT = """/* Copyright (c) Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * {}
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {} */"""
NO_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
GPL_TEXT = """# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
# Licence as published by the Free Software Foundation; either version 2.1 of the Licence, or (at
# your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy, to deal in it
subject to the following conditions:\r\n\r
The above copyright notice and this permission notice shall be included in all copies."""


def test_detects_sample_licenses_without_shuffle(spark, medium_dir, capsys):
    scan_df = queries.license_scan(spark, medium_dir)
    texts = dict(read_rows(medium_dir, "documents", "doc_id", "text"))
    notices = {name: notice for notice, name in ONE_LINE_NOTICES.items()}
    actual = scan_df.collect()
    assert len(actual) == len(texts) and any(row.matches for row in actual)
    for row in actual:
        text = texts[row.doc_id]
        assert set(row.licenses) >= {
            name for name, notice in notices.items() if notice in text
        }
        for match in row.matches:
            assert notices[match.license].split()[-2] in text[match.start : match.end]
    assert "Exchange" not in get_query_plan(scan_df, capsys)


def test_rules_apply_in_order_to_contiguous_sentences(spark):
    reserved = "All-Rights-Reserved"
    expected = {
        BSD_TEXT.format("", ""): ([reserved, "BSD-2-Clause"], "permissive"),
        BSD_TEXT.format("", NO_ENDORSEMENT_CLAUSE): (
            [reserved, "BSD-3-Clause"],
            "permissive",
        ),
        BSD_TEXT.format("Military use is not permitted.", ""): ([reserved], "reserved"),
        GPL_TEXT: (["LGPL-2.1-or-later"], "copyleft"),
        MIT: (["MIT"], "permissive"),
        "// SPDX-License-Identifier: GPL-2.0-or-later": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        "Distributed under GPLv3. Available under CC0.": (
            ["CC0-1.0", "GPL-3.0-only"],
            "copyleft",
        ),
        "Subject to the terms of the Mozilla Public License, v. 2.0.": (
            ["MPL-2.0"],
            "copyleft",
        ),
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": (
            ["CC-BY-NC-SA-3.0"],
            "non_commercial",
        ),
        "This is not licensed under the MIT License.": ([], "unknown"),
        f"{generate_text(0, 200_000)}. Released under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        "She studied at MIT.": ([], "none"),
        "": ([], "none"),
        None: ([], "none"),
    }
    actual = (
        scan_licenses(table(spark, list(enumerate(expected)))).sort("doc_id").collect()
    )
    assert [(row.licenses, row.category) for row in actual] == list(expected.values())


def test_unicode_offsets_duplicate_rows_and_empty_input(spark):
    actual = scan_licenses(
        table(spark, [(None, "Ça 😀. All rights reserved. Fin.")] * 2)
    ).collect()
    assert [row.matches for row in actual] == [
        [("All-Rights-Reserved", "reserved", 6, 26)]
    ] * 2
    assert scan_licenses(table(spark, [])).collect() == []
