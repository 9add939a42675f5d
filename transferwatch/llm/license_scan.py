"""License scans by patience alignment.

A text is aligned with a license template on the words that occur exactly once in both: the
longest increasing subsequence of their positions is kept as anchors, and each gap between
anchors is aligned in the same way.  The share of the template's words that are matched is its
coverage.  Words that name the license or its version must all be there, side by side, whatever
else is missing.  Only stretches of a text in which a template's less common words lie close together
are aligned, so a license is found anywhere in a long text, and as often as it occurs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferwatch.llm.common import read_table

MIN_COVERAGE = 0.8

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_APACHE_NOTICE = (
    "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s} "
    "as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later "
    "version."
)
_GNU = (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("1", "3")),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Licenses that are cited by name, with the versions in use.
_NAMED = (
    ("MIT", "MIT", ()), ("ISC", "ISC", ()), ("BSD", "BSD", ()), ("BSD-2-Clause", "BSD 2-Clause", ()), ("BSD-2-Clause", "2-Clause BSD", ()),
    ("BSD-3-Clause", "BSD 3-Clause", ()), ("BSD-3-Clause", "3-Clause BSD", ()), ("Apache", "Apache", ("1.0", "1.1", "2.0")), ("Elastic", "Elastic", ("2.0",)),
    ("MPL", "Mozilla Public", ("1.1", "2.0")), ("EPL", "Eclipse Public", ("1.0", "2.0")), ("BSL", "Boost Software", ("1.0",)),
    ("Artistic", "Artistic", ("1.0", "2.0")), ("Zlib", "zlib", ()), ("SSPL", "Server Side Public", ("1",)), ("BUSL", "Business Source", ("1.1",)),
)


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for name, words, versions in _GNU:
        yield name, f"This work is licensed under the {{GNU {words}}}."
        yield name, f"under the terms of the {{GNU {words}}}"
        yield name, f"Licensed under the {{{name}}}."
        for version in versions:
            full = version if "." in version else f"{version}.0"
            yield f"{name}-{full}", _GNU_NOTICE % (words, version)
            for written in {version: 0, full: 0}:
                yield f"{name}-{full}", f"This work is licensed under the {{GNU {words}}}, {{version {written}}}."
                yield f"{name}-{full}", f"under the terms of the {{GNU {words}}}, {{version {written}}}"
                yield f"{name}-{full}", f"Licensed under the {{GNU {words}}} {{v{written}}}."
                for short in (f"{name}v{written}", f"{name}-{written}", f"{name} v{written}", f"{name} {written}", f"{name} version {written}"):
                    yield f"{name}-{full}", f"Licensed under the {{{short}}}."


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for short, long in _CREATIVE_COMMONS:
        for code, words in {(short, long): 0, (short.replace("-", " "), long.replace("-", " ")): 0}:
            yield f"CC-{short}", f"Licensed under {{CC {code}}}."
            yield f"CC-{short}", f"This work is licensed under a {{Creative Commons {words} License}}."
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
                yield f"CC-{short}-{version}", f"Licensed under {{CC {code} {version}}}."
                yield f"CC-{short}-{version}", f"Licensed under {{CC-{short}-{version}}}."
                yield f"CC-{short}-{version}", f"This work is licensed under a {{Creative Commons {words} {version}}} International License."


def _named_templates() -> Iterator[tuple[str, str]]:
    for name, words, versions in _NAMED:
        for verb in ("Released", "Licensed"):
            yield name, f"{verb} under the {{{words}}} {{License}}."
            for version in versions:
                yield f"{name}-{version}", f"{verb} under the {{{words}}} {{License}}, Version {{{version}}}."


#: Identifiers of machine-readable license lines, and the license that each stands for.
_IDENTIFIERS = {i: i for i in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "EPL-2.0", "BSL-1.0", "Zlib", "CC0-1.0", "Unlicense")} | {
    f"{name}-{version if '.' in version else f'{version}.0'}{suffix}": f"{name}-{version if '.' in version else f'{version}.0'}"
    for name, _, versions in _GNU for version in versions for suffix in ("", "-only", "-or-later")
} | {f"CC-{short}-{version}": f"CC-{short}-{version}" for short, _ in _CREATIVE_COMMONS for version in ("3.0", "4.0")}


def _short_templates() -> Iterator[tuple[str, str]]:
    """Lines that hold little more than a license's name."""
    for written, name in _IDENTIFIERS.items():
        yield name, f"{{SPDX-License-Identifier: {written}}}"
    for name, _, versions in _GNU:
        for article in ("", "the "):
            yield name, f"under {article}{{{name}}}"
            for version in versions:
                for short in {f"{name}v{version}": 0, f"{name}-{version}": 0, f"{name} {version}": 0, f"{name} v{version}": 0}:
                    yield f"{name}-{version if '.' in version else f'{version}.0'}", f"under {article}{{{short}}}"
    for short, long in _CREATIVE_COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{version}", f"under the {{Creative Commons {long} {version}}} License"
    yield "CC0-1.0", "{CC0 1.0} Universal"
    yield "CC0", "under {CC0}"
    yield "CC0", "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work."
    yield "Unlicense", "This is {free and unencumbered} software released into the {public domain}."
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}."


#: License names that count only if a line holds nothing else; elsewhere they may just be talked about.
HEADINGS = tuple((name, f"{{{words} License}}") for name, words, _ in _NAMED) + tuple((name, f"{{GNU {words}}}") for name, words, _ in _GNU) + (
    ("Apache-2.0", "{Apache License 2.0}"), ("Apache-2.0", "{Apache License, Version 2.0}"), ("MPL-2.0", "{Mozilla Public License Version 2.0}"),
)
#: Words that turn a grant into its opposite if they stand right before it, or before its verb.
_NOT = frozenset(["not", "never", "isn't", "aren't", "wasn't", "cannot", "no"])


#: Notices that grant nothing: reserved rights, also in other languages, and proprietary works.
_RESERVED = (
    ("All-Rights-Reserved", "{All rights reserved}."),
    ("All-Rights-Reserved", "{All rights are reserved}."),
    ("All-Rights-Reserved", "{Tous droits réservés}."),
    ("All-Rights-Reserved", "{Alle Rechte vorbehalten}."),
    ("All-Rights-Reserved", "{Todos los derechos reservados}."),
    ("All-Rights-Reserved", "{Tutti i diritti riservati}."),
    ("All-Rights-Reserved", "{Todos os direitos reservados}."),
    ("All-Rights-Reserved", "No part of this publication may be {reproduced}, distributed, or transmitted in any form or by any means, without the "
                            "prior written {permission} of the publisher."),
    ("Proprietary", "{Proprietary and confidential}."),
    ("Proprietary", "{Confidential and proprietary}."),
    ("Proprietary", "This software is {proprietary}."),
    ("Proprietary", "{Unauthorized copying} of this file, via any medium, is strictly {prohibited}."),
)
#: License and wording of grants and notices, as the licenses' own texts give them or as they are commonly cited.
#: Words in braces name the license or its version.  A notice without a version gives a license without one.
TEMPLATES = (
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD", _BSD_GRANT),
    ("Apache-2.0", _APACHE_NOTICE),
    *_named_templates(),
    *_gnu_templates(),
    *_creative_commons_templates(),
    *_short_templates(),
    *_RESERVED,
)
#: English words too common to point to a license.
COMMON = frozenset("a above all an and any are as at by can do following for free from in is it may must not of or other that the this to under use with you".split())


def plain_words(text: str) -> list[str]:
    """Words in lower case and American spelling without punctuation around them; a word of punctuation only is empty."""
    return [w.strip("\"'()[]{}<>.,;:!?*#/|-") for w in text.lower().replace("licence", "license").split()]


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both: the patience alignment of ``a`` and ``b``."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {b[y]: y for y in range(j, j_end) if in_b[b[y]] == 1}
        once = [(x, place[a[x]]) for x in range(i, i_end) if in_a[a[x]] == 1 and a[x] in place]
        # The longest run of anchors that rises in b too.
        tails, best, before = [], [], []
        for n, (_, y) in enumerate(once):
            at = bisect_left(tails, y)
            tails[at:at + 1], best[at:at + 1] = [y], [n]
            before.append(best[at - 1] if at else -1)
        anchors, n = [], best[-1] if best else -1
        while n >= 0:
            anchors.append(once[n])
            n = before[n]
        for x, y in anchors:  # from the last to the first
            todo.append((x + 1, i_end, y + 1, j_end))
            pairs.append((x, y))
            i_end, j_end = x, y
        if anchors:
            todo.append((i, i_end, j, j_end))
    return sorted(pairs)


class Template:
    """A license's wording as words; ``seeds`` are its less common words with their first places.

    ``names`` holds the places of each run of words that was in braces.
    """

    def __init__(self, name: str, text: str, min_coverage: float) -> None:
        self.name, self.words, self.names = name, [], []
        for i, part in enumerate(re.split("[{}]", text)):
            start = len(self.words)
            self.words += [w for w in plain_words(part) if w]
            if i % 2:
                self.names.append(range(start, len(self.words)))
        self.named = sum(map(len, self.names))
        self.enough = min_coverage * len(self.words)
        telling = {w for w in self.words if w not in COMMON} or set(self.words)
        self.seeds = {w: self.words.index(w) for w in telling}
        #: Seeds that a match holds at least, whichever words are missing.
        self.needed = max(1, len(self.seeds) - int(len(self.words) - self.enough + 1e-9))
        self.must = {self.words[i] for run in self.names for i in run} & self.seeds.keys()

    def match(self, words: list[str], start: int, end: int) -> tuple[int, int, int] | None:
        """Number of matched words, first word and end of this license between two places, if it stands there."""
        pairs = patience(words[start:end], self.words)
        # Words matched far from the rest are chance.
        while len(pairs) > 1 and pairs[1][0] - pairs[0][0] > 3 + pairs[1][1] - pairs[0][1]:
            pairs.pop(0)
        while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > 3 + pairs[-1][1] - pairs[-2][1]:
            pairs.pop()
        if not pairs or len(pairs) < self.enough or pairs[-1][0] - pairs[0][0] >= 1.5 * len(self.words):
            return None
        at = {j: start + i for i, j in pairs}
        for run in self.names:
            if not all(i in at for i in run) or sum(map(bool, words[at[run[0]] : at[run[-1]] + 1])) > len(run):
                return None
        return len(pairs), start + pairs[0][0], start + pairs[-1][0] + 1


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_coverage: float) -> None:
        self.templates = [Template(name, text, min_coverage) for name, text in templates]
        self.headings = {" ".join(t.words): t.name for t in (Template(name, text, 1.0) for name, text in HEADINGS)}
        self.seeds = {w for t in self.templates for w in t.seeds}

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, first word and end of each license in ``text``; of overlapping ones the best stays.

        That is the one that names its license with the most words, then the one with the highest coverage.
        """
        words, places = plain_words(text), {}
        for i, word in enumerate(words):
            if word in self.seeds:
                places.setdefault(word, []).append(i)
        found = []
        for template in self.templates if places else ():
            if template.must <= places.keys() and len(template.seeds.keys() & places.keys()) >= template.needed:
                found += ((template.named, match) for match in self._align(template, words, places) if not self._denied(template, words, match[2]))
        if "license" in places:
            found += self._headings(text)
        chosen: list[tuple[str, float, int, int]] = []
        for _, match in sorted(found, key=lambda f: (-f[0], -f[1][1], f[1][2] - f[1][3], f[1][2], f[1][0])):
            if all(match[3] <= c[2] or match[2] >= c[3] for c in chosen):
                chosen.append(match)
        return sorted(chosen, key=lambda m: m[2])

    @staticmethod
    def _denied(template: Template, words: list[str], first: int) -> bool:
        """Whether a short grant is negated, as in "not licensed under the ...": long ones are quoted as a whole."""
        return len(template.words) < 12 and not _NOT.isdisjoint(words[max(0, first - 2) : first])

    def _headings(self, text: str) -> Iterator[tuple[int, tuple[str, float, int, int]]]:
        """Lines that hold a license's name and nothing else."""
        at = 0
        for line in text.splitlines():
            size = len(line.split())
            if 0 < size <= 8:
                name = self.headings.get(" ".join(w for w in plain_words(line) if w))
                if name:
                    yield size, (name, 1.0, at, at + size)
            at += size

    def _align(self, template: Template, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[str, float, int, int]]:
        """Matches of one template, each searched from where a seed says that the license starts.

        The search goes on right behind a match, so that of many copies in a row each starts a search of its own.
        """
        size = len(template.words)
        seeds = sorted((i, word) for word in template.seeds for i in places.get(word, ()))
        done = 0
        for start in sorted({i - template.seeds[word] for i, word in seeds}):
            if start + size <= done:
                continue
            start = max(start, done)
            end = start + size + size // 2 + 1
            near = seeds[bisect_left(seeds, (start,)) : bisect_left(seeds, (end,))]
            if len(near) < template.needed or len({word for _, word in near}) < template.needed:
                continue
            # The next copy's first words can hide this one's, so the license's own length is tried too.
            matches = [m for stop in (start + size, end) if (m := template.match(words, start, stop))]
            if matches:
                matched, first, done = max(matches, key=lambda m: m[0])
                yield template.name, matched / size, first, done


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Licenses and notices of reserved rights in the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns a row for each: ``doc_id``, ``license``, ``coverage`` (share of the template's words found in order),
    ``first_word`` and ``end_word`` (positions among the text's words, the second exclusive).  Texts that are null or
    hold no license give no rows.  Repeated rows are scanned each; a table without rows gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, min_coverage)
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for match in scanner.scan(text or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "license", "coverage", "first_word", "end_word"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(scan, "doc_id long, license string, coverage double, first_word long, end_word long")


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license grant and notice in ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
