"""Licence notices in made-up texts."""

import random

from ledgerflow.llm.licenses import LICENSES, TEMPLATES, WORD, LicenseScan, find_licenses


def test_every_template_finds_itself_among_other_text():
    scanner = LicenseScan(TEMPLATES)
    for name, notice in TEMPLATES.items():
        text = f"Some words before.\n(c) Them. {notice.replace(' and ', ' and' + chr(10), 1)}.\nSome words after." + " more" * 500
        assert {row[1] for row in scanner.scan(text)} == {name}


def test_one_word_makes_another_licence():
    scanner = LicenseScan(TEMPLATES)
    assert scanner.scan("Licensed under CC BY-ND 4.0")[0][1] is None
    assert scanner.scan("Licensed under the GNU General Public License, version 4")[0][1] is None
    long = TEMPLATES["MIT text"]
    assert scanner.scan(long.replace("hereby ", ""))[0][1::2] == ("MIT text", 1)
    assert scanner.scan("No such word here") == []


def test_notices_close_together_are_all_found():
    scanner = LicenseScan(TEMPLATES)
    mit, gpl = TEMPLATES["MIT"], TEMPLATES["GPL-3.0"]
    found = lambda text: [(row[0], row[1], row[4]) for row in scanner.scan(text)]
    assert found(f"{mit}.\n{gpl}.") == [(0, "MIT", 0), (1, "GPL-3.0", len(mit) + 2)]
    assert found(f"{gpl}, or {mit}, or {mit}") == [(0, "GPL-3.0", 0), (0, "MIT", len(gpl) + 5), (0, "MIT", len(gpl + mit) + 10)]
    long = f"{mit} " + "word " * 3000
    assert [row[1] for row in scanner.scan(long + f"{gpl} " + long + "Another licence")] == ["MIT", "GPL-3.0", "MIT", None]


def test_lines_may_break_at_any_word():
    scanner = LicenseScan(TEMPLATES)
    for name, notice in TEMPLATES.items():
        words = notice.split(" ")
        for k in range(1, len(words)):
            text = "Before.\n" + " ".join(words[:k]) + "\n# " + " ".join(words[k:]) + "\nAfter."
            assert [row[:2] for row in scanner.scan(text)] == [(1, name)], text


def test_notices_as_their_authors_word_them():
    scanner = LicenseScan(LICENSES)
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
              "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} 4.0 International License."
    for text, name in [(header.format("General Public License", 3), "GPL-3.0"), (header.format("General Public License", 2), "GPL-2.0"),
                       (header.format("Lesser General Public License", 3), "LGPL-3.0"),
                       (header.format("Affero General Public License", 3), None), (header.format("General Public License", 1), None),
                       (work.format("Attribution"), "CC-BY-4.0"), (work.format("Attribution-NonCommercial"), "CC-BY-NC-4.0"),
                       (work.format("Attribution-ShareAlike"), "CC-BY-SA-4.0"), (work.format("Attribution-NoDerivatives"), None)]:
        assert {row[1] for row in scanner.scan(text)} == {name}, text
    for name, notices in LICENSES.items():
        for notice in notices:
            assert [row[1] for row in scanner.scan(notice)] == [name], notice


def test_short_forms_and_beginnings_of_licence_texts():
    scanner = LicenseScan(LICENSES)
    for text, name in [("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
                       ("GNU General Public License v3.0", "GPL-3.0"), ("Mozilla Public License Version 2.0\n====", "MPL-2.0"),
                       ("Apache License\n  Version 2.0, January 2004", "Apache-2.0"), ("MIT License\n\nCopyright (c) 2020 Them", "MIT"),
                       ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "LGPL-3.0"),
                       ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3", None), ("Apache License, Version 1.1", None)]:
        assert [row[1] for row in scanner.scan(text)] == [name], text


def every_exact_notice(text):
    """Each place of each wording, longest first, without overlaps."""
    words = [(match.group().lower(), match.start()) for match in WORD.finditer(text)]
    plain, fits = [word for word, _ in words], []
    for name, notices in LICENSES.items():
        for notice in (WORD.findall(notice.lower()) for notice in notices):
            fits += [(-len(notice), at, name) for at in range(len(words)) if plain[at:at + len(notice)] == notice]
    taken, found = set(), []
    for length, at, name in sorted(fits):
        if taken.isdisjoint(range(at, at - length)):
            taken.update(range(at, at - length))
            found.append((words[at][1], name))
    return sorted(found)


def test_equals_a_comparison_of_every_wording_at_every_place():
    rng, scanner = random.Random(2), LicenseScan(LICENSES)
    notices = [notice for notices in LICENSES.values() for notice in notices]
    for _ in range(150):
        parts = [rng.choice(notices) if rng.random() < 0.4 else " ".join(rng.choices(["words", "of", "the", "file", "2", "version"], k=9))
                 for _ in range(rng.randint(1, 12))]
        text = rng.choice([". ", "\n", " * "]).join(parts)
        assert [(row[4], row[1]) for row in scanner.scan(text) if row[1] and not row[3]] == every_exact_notice(text), text


def test_rows(spark):
    rows = [(1, "a\nReleased under the MIT License.\nb", 9), (2, None, 9), (3, "", 9), (1, "a\nReleased under the MIT License.\nb", 9),
            (None, "x " * 50_000 + "\nAll rights and copyright reserved", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    got = [(row.doc_id, row.line, row.license, row.edits) for row in find_licenses(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, "MIT", 0), (1, 1, "MIT", 0), (None, 1, None, 0)], key=str)
    assert find_licenses(docs.limit(0)).count() == 0
