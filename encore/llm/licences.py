"""Find licence notices by comparing normalised text with templates.

A piece of text matches a template when the Dice coefficient of their sets of word pairs reaches the
threshold.  Pieces are sentences, lines, paragraphs, and windows of as many words as a template has, so a
notice is found inside other text, across line breaks and behind comment marks.  Two exact bounds keep most text out of the comparison: a match needs at least one
of a few pairs of the template, and set sizes whose ratio allows the threshold.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
from pyspark.sql import DataFrame

from encore.llm.columns import with_results

#: Notices by SPDX identifier, as projects put them into files and documents.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": ("This work is marked with CC0 1.0 Universal.", "Released into the public domain under CC0 1.0."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

#: The names by which short notices call a licence.
TITLES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3", "GPL v3"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2", "GPL v2"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License",),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",),
    "CC-BY-NC-ND-4.0": ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",),
    "CC0-1.0": (),
    "Unlicense": ("Unlicense",),
}
SHORT = ("Licensed under the {}", "Released under the {}", "Distributed under the {}", "Licensed under the terms of the {}")
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
for _name, _header in {
    "LGPL-3.0": ("program", "Lesser", "3"), "LGPL-2.1": ("library", "Lesser", "2.1"), "AGPL-3.0": ("program", "Affero", "3")
}.items():
    TEMPLATES[_name] = (GNU_HEADER.format(*_header),)
for _name, _titles in TITLES.items():
    _short = [wording.format(title) for title in _titles for wording in SHORT]
    TEMPLATES[_name] = (*TEMPLATES.get(_name, ()), *_short, f"SPDX-License-Identifier: {_name}")

WORDS = re.compile(r"\w+(?:\.\d+)*")
LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"\S.*?(?:[.!?:](?=\s|$)|$)", re.MULTILINE)
PARAGRAPH = re.compile(r"\S(?:[^\n]|\n(?!\s*\n))*")
SCHEMA = "licences array<struct<licence:string,dice:double,start:int,end:int>>"


def word_pairs(text: str) -> set[tuple[str, str]]:
    return set(pairwise(WORDS.findall(text.lower())))


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Scanner:
    def __init__(self, templates: dict[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, word_pairs(text)) for name, texts in templates.items() for text in texts]
        self.sizes = [len(WORDS.findall(text)) - 1 for texts in templates.values() for text in texts]
        self.needed = ahocorasick.Automaton()
        self.needing: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, pairs) in enumerate(self.templates):
            # A match shares at least t / (2 - t) of the template's pairs, so it holds one of any larger rest.
            shared = math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
            for a, b in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[: len(pairs) - shared + 1]:
                self.needed.add_word(f" {a} {b} ", True)
                self.needing[a, b].append(i)
        self.needed.make_automaton()

    def may_match(self, text: str) -> bool:
        plain = " " + " ".join(WORDS.findall(text.lower())) + " "
        return next(self.needed.iter(plain), None) is not None

    def best(self, text: str) -> tuple[str, float] | None:
        """The likeliest template of a piece, the first of equals."""
        pairs = word_pairs(text)
        least = len(pairs) * self.threshold / (2 - self.threshold) - 1e-9
        most = len(pairs) * (2 - self.threshold) / self.threshold + 1e-9
        near = [(dice(pairs, own), name) for name, own in self.templates if least <= len(own) <= most]
        score, name = max(near, key=lambda x: x[0], default=(0.0, ""))
        return (name, score) if score >= self.threshold and pairs else None

    def windows(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """For each template, the likeliest windows of its length that match and don't overlap."""
        words = list(WORDS.finditer(text))
        pairs = list(pairwise(m[0].lower() for m in words))
        starts: dict[int, set[int]] = defaultdict(set)
        for at, pair in enumerate(pairs):
            for i in self.needing.get(pair, ()):
                size = self.sizes[i]
                starts[i].update(range(max(0, at - size + 1), max(0, min(at, len(pairs) - size)) + 1))
        for i, own in starts.items():
            (name, template), size = self.templates[i], self.sizes[i]
            best = None
            for start in sorted(own):
                score = dice(set(pairs[start : start + size]), template)
                if score < self.threshold:
                    continue
                match = name, score, words[start].start(), words[min(start + size, len(pairs))].end()
                if best and match[2] >= best[3]:
                    yield best
                    best = None
                if not best or score > best[1]:
                    best = match
            if best:
                yield best

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, dice, start, end) of matching pieces in order; of overlapping ones the likeliest, then the longest."""
        if not text or not self.may_match(text):
            return []
        found = list(self.windows(text))
        for start, end in {m.span() for kind in (SENTENCE, LINE, PARAGRAPH) for m in kind.finditer(text)}:
            piece = text[start:end]
            if self.may_match(piece) and (match := self.best(piece)):
                found.append((*match, start, end))
        kept: list[tuple[str, float, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[1], m[2] - m[3], m[2])):
            at = bisect(kept, match[2], key=lambda k: k[2])
            if (not at or kept[at - 1][3] <= match[2]) and (at == len(kept) or match[3] <= kept[at][2]):
                kept.insert(at, match)
        return kept


def find_licences(
    documents: DataFrame, text: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Adds ``licences``: each notice with its licence, Dice coefficient and place in the text.

    Rows are independent; a NULL or empty text has none, and other columns pass through.
    """

    def prepare():
        scanner = Scanner(templates, threshold)
        names = ("licence", "dice", "start", "end")
        return lambda value: ([dict(zip(names, match)) for match in scanner.scan(value)],)

    return with_results(documents, text, SCHEMA, prepare)
