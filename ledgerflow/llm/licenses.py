"""Find licence notices in texts by their wording.

A block of words around every licence word is compressed with the wordings of
each licence as dictionary.  The licences are ranked by the bytes that this
saves, and the first whose exact wording stands at the licence word wins.  Its
words are taken out of all later blocks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short notices of common licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: What the Free Software Foundation and Creative Commons ask authors to write, and common variants.
GNU_NOTICES = ["GNU {0} version {1}", "GNU {0} v{1}",
               "GNU {0} as published by the Free Software Foundation, either version {1} of the License",
               "GNU {0} as published by the Free Software Foundation, either version {1}",
               "GNU {0} as published by the Free Software Foundation, version {1} of the License",
               "GNU {0} as published by the Free Software Foundation, version {1}",
               "under the terms of the GNU {0}, version {1}",
               "under the terms of version {1} of the GNU {0}"]
CC_NOTICES = ["Creative Commons {0} 4.0 International Public License",
              "licensed under a Creative Commons {0} 4.0 International License",
              "licensed under the Creative Commons {0} 4.0 International License",
              "licensed under Creative Commons {0} 4.0 International"]
NOTICES = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file',
                   "Apache License, Version 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [notice.format("Attribution") for notice in CC_NOTICES],
    "CC-BY-NC-4.0": [notice.format("Attribution-NonCommercial") for notice in CC_NOTICES],
    "CC-BY-SA-4.0": [notice.format("Attribution-ShareAlike") for notice in CC_NOTICES],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": [notice.format("General Public License", 2) for notice in GNU_NOTICES],
    "GPL-3.0": [notice.format("General Public License", 3) for notice in GNU_NOTICES],
    "LGPL-3.0": [notice.format("Lesser General Public License", 3) for notice in GNU_NOTICES],
    "MIT": ["The MIT License (MIT)", "Licensed under the MIT License", "MIT License Copyright (c)"],
}

#: All wordings by licence, with the lines by which source files name theirs.
LICENSES = {name: [text, *NOTICES.get(name, []), *([] if " " in name else [f"SPDX-License-Identifier: {name}"])]
            for name, text in TEMPLATES.items()}

#: Every notice has one of these; its words may stand on two lines.
CUE = re.compile(r"licen[cs]e|copyright|public[^\w.!?]+domain|permission[^\w.!?]+is|redistribution[^\w.!?]+and"
                 r"|\bCC[^\w.!?]+BY\b", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+")

#: Stands for a word of a notice that was found.
TAKEN = "\uffff"


def nearest_passage(notice: str, text: str) -> tuple[int, int, int]:
    """The fewest edits between a notice and any passage of ``text``, and
    where that passage begins and ends."""
    row = [(0, -at) for at in range(len(text) + 1)]
    for k, word in enumerate(notice, 1):
        above, row = row, [(k, 0)]
        for at, other in enumerate(text, 1):
            row.append(min((above[at][0] + 1, above[at][1]), (row[-1][0] + 1, row[-1][1]),
                           (above[at - 1][0] + (word != other), above[at - 1][1])))
    edits, begin, end = min((*cell, at) for at, cell in enumerate(row))
    return edits, -begin, end


class LicenseScan:
    """``templates`` has one wording or several by licence.  ``most_edits`` is
    the share of a notice's words that may differ: short notices have to be
    exact, as one word there names another licence."""

    def __init__(self, templates: dict[str, str | list[str]], most_edits: float = 0.05, level: int = 3):
        self.plain = zstandard.ZstdCompressor(level=level)
        self.most_edits = most_edits
        #: One character for each word of the templates, so that searching for words is searching in a string.
        self.letters: dict[str, str] = {}
        self.packers: dict[str, zstandard.ZstdCompressor] = {}
        self.notices: dict[str, list[str]] = {}
        for name, texts in templates.items():
            wordings = [WORD.findall(text.lower()) for text in ([texts] if isinstance(texts, str) else texts)]
            known = "\n".join(map(" ".join, wordings)).encode().ljust(8)
            known = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.packers[name] = zstandard.ZstdCompressor(dict_data=known)
            self.notices[name] = ["".join(self.letters.setdefault(word, chr(len(self.letters) + 1)) for word in wording)
                                  for wording in wordings if wording]
        #: Words before and after a licence word that may belong to its notice.
        self.reach = max((len(notice) for notices in self.notices.values() for notice in notices), default=0) * 21 // 20 + 1

    def scan(self, text: str) -> list[tuple[int, str | None, int, int, int]]:
        """By notice: the line from 0 in which it begins, the licence, the
        bytes saved, the words that differ and the character at which it
        begins.  A line with a licence word outside of these notices has an
        unknown one, with None as licence."""
        if not CUE.search(text):
            return []
        spans = [word.span() for word in WORD.finditer(text)]
        starts, breaks = [start for start, _ in spans], [end.start() for end in re.finditer("\n", text)]
        words = [text[start:end].lower() for start, end in spans]
        letters = [self.letters.get(word, "\0") for word in words]
        found, unknown = [], {}
        for cue in CUE.finditer(text):
            at = bisect_right(starts, cue.start()) - 1
            if letters[at] == TAKEN:
                continue
            low, high = max(at - self.reach, 0), at + self.reach + 1
            best = self.winner(words[low:high], "".join(letters[low:high]), at - low)
            if best:
                name, saved, edits, begin, end = best
                start = spans[low + begin][0]
                found.append((bisect_left(breaks, start), name, saved, edits, start))
                words[low + begin:low + end] = [""] * (end - begin)
                letters[low + begin:low + end] = [TAKEN] * (end - begin)
            else:
                unknown.setdefault(bisect_left(breaks, cue.start()), cue.start())
        return sorted(found + [(line, None, 0, 0, start) for line, start in unknown.items()], key=lambda row: row[-1])

    def winner(self, words: list[str], letters: str, cue: int) -> tuple[str, int, int, int, int] | None:
        """The licence that saves most bytes of a block and has a wording at the
        word ``cue``; of its wordings there, that with the fewest edits, then
        the longest."""
        block = " ".join(words).encode()
        plain = len(self.plain.compress(block))
        saved = {name: plain - len(packer.compress(block)) for name, packer in self.packers.items()}
        for name in sorted(saved, key=lambda name: (-saved[name], name)):
            fits = [(edits, begin - end, begin, end) for notice in self.notices[name]
                    for edits, begin, end in self.places(notice, letters) if begin <= cue < end and TAKEN not in letters[begin:end]]
            if fits:
                edits, _, begin, end = min(fits)
                return name, saved[name], edits, begin, end
        return None

    def places(self, notice: str, words: str) -> Iterator[tuple[int, int, int]]:
        """Edits, begin and end of every passage with the wording of ``notice``.

        Of one part more than the edits allowed, at least one is unchanged."""
        allowed = int(self.most_edits * len(notice))
        begins = set()
        for low, high in pairwise(len(notice) * k // (allowed + 1) for k in range(allowed + 2)):
            at = words.find(notice[low:high])
            while at >= 0:
                begins.add(at - low)
                at = words.find(notice[low:high], at + 1)
        for at in begins:
            if words.startswith(notice, max(at, 0)):
                yield 0, max(at, 0), max(at, 0) + len(notice)
            elif allowed:
                first = max(at - allowed, 0)
                edits, begin, end = nearest_passage(notice, words[first:at + len(notice) + allowed])
                if edits <= allowed:
                    yield edits, first + begin, first + end


def find_licenses(docs: DataFrame, templates: dict[str, str | list[str]] = LICENSES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per licence notice: ``key``, ``line`` (from 0) in which it
    begins, ``license``, ``bytes_saved``, ``edits`` and ``start``, the
    character of the text (from 0) at which it begins.

    A line with a licence word that belongs to no known notice has one row
    with a null ``license``.  Whole texts are read; null and empty ones have
    no notices.  Repeated rows repeat theirs.  Columns other than the key and
    text are not read.  No shuffle: each task scans the rows it reads.
    """
    @F.arrow_udf("array<struct<line: int, license: string, bytes_saved: int, edits: int, start: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = LicenseScan(templates)
        names = ("line", "license", "bytes_saved", "edits", "start")
        kind = pa.list_(pa.struct([("line", pa.int32()), ("license", pa.string()), ("bytes_saved", pa.int32()),
                                   ("edits", pa.int32()), ("start", pa.int32())]))
        return pa.array([[dict(zip(names, row)) for row in scanner.scan(text.as_py() or "")] for text in texts], kind)

    return (docs.select(F.col(key).alias("key"), F.explode(scan(F.col(text))).alias("notice"))
            .select(F.col("key").alias(key), "notice.*"))
