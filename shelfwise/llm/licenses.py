"""Licence statements in texts, found by patience alignment with templates.

Around each place where a telling word of a template occurs, the text is aligned
with the template: words that occur once in both are anchors, the longest run of
anchors in the same order is kept, and the gaps between them are aligned again in
the same way. A statement counts where enough of the template's words are matched,
and the ones that tell its licence from others (name, variant, version) all are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_COVERAGE = 0.8

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

# Common licence statements and notices, by licence. Words in braces identify it and must stand in the text as they are.
TEMPLATES = {
    "Apache-2.0 statement": "Licensed under the {Apache License}, Version {2.0}.",
    "Apache-2.0 notice": """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under
        the License.""",
    "MIT statement": "Released under the {MIT} License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD statement": "Released under the {BSD} License.",
    "BSD-2-Clause statement": "Released under the {BSD 2-Clause} License.",
    "BSD-3-Clause statement": "Released under the {BSD 3-Clause} License.",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        {endorse or promote products} derived from this software without specific prior written permission.""",
    "MPL-2.0 statement": "Licensed under the {Mozilla Public License}, Version {2.0}.",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC0-1.0 statement": "Licensed under {CC0 1.0}.",
    "CC0-1.0 release": "Released under {CC0 1.0}.",
    "CC0-1.0 waiver": """To the extent possible under law, the author has {waived all copyright} and related or neighboring
        rights to this work.""",
    "All rights reserved": "All rights reserved.",
}
for _name, _title, _version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES |= {
        f"{_name} statement": f"This work is licensed under the {{GNU {_title} Public License}}, {{version {_version}}}.",
        f"{_name} notice": f"""This program is free software: you can redistribute it and/or modify it under the terms of the
            {{GNU {_title} Public License}} as published by the Free Software Foundation, either {{version {_version}}} of the
            License, or (at your option) any later version."""}
for _name, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("3.0", "4.0"):
        TEMPLATES |= {
            f"CC-{_name}-{_version} statement": f"Licensed under {{CC {_name} {_version}}}.",
            f"CC-{_name}-{_version} notice": f"""This work is licensed under a {{Creative Commons {_title} {_version}}}
                International License."""}

_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """(text position, template position) of the words that patience alignment matches, in order."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(template[c:d], c) if theirs[word] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if ours[w] == 1 and w in place])
        found += anchors
        for (i, k), (j, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]) if anchors else ():
            gaps.append((i + 1, j, k + 1, m))
    return sorted(found)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second members increase."""
    ends, last, before = [], [], {}
    for n, (_, k) in enumerate(pairs):
        at = bisect_left(ends, k)
        before[n] = last[at - 1] if at else None
        ends[at:at + 1], last[at:at + 1] = [k], [n]
    chain, n = [], last[-1] if last else None
    while n is not None:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


class Scanner:
    """Templates as words, each with the few telling words that lead to it."""

    def __init__(self, templates: dict[str, str], min_coverage: float):
        self.min_coverage = min_coverage
        self.words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.identity: dict[str, list[range]] = {}
        self.leads: dict[str, list[tuple[str, int]]] = {}
        for name, words in self.words.items():
            parts = [len(_WORD.findall(part)) for part in re.split("[{}]", templates[name])]
            self.identity[name] = [range(sum(parts[:i]), sum(parts[:i + 1])) for i in range(1, len(parts), 2)]
            if self.identity[name]:  # its first word is in every such statement
                place = self.identity[name][0][0]
                self.leads.setdefault(words[place], []).append((name, place))
                continue
            once = [w for w, n in Counter(words).items() if n == 1]
            for word in sorted(once, key=lambda w: (-len(w), w))[:2 + len(words) // 20]:
                self.leads.setdefault(word, []).append((name, words.index(word)))

    def identifies(self, name: str, pairs: list[tuple[int, int]]) -> bool:
        """Whether the identifying words are all matched, each group of them by neighbouring words."""
        place = {k: i for i, k in pairs}
        return all(place.get(k, -1) == place.get(group[0], -2) + k - group[0] for group in self.identity[name] for k in group)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, start, end) of each statement by place; of overlapping ones the longest match stays."""
        low = (text or "").lower()
        if not any(lead in low for lead in self.leads):
            return []
        marks = list(_WORD.finditer(text))
        words, hits = [m.group().lower() for m in marks], set()
        for at, word in enumerate(words):
            for name, place in self.leads.get(word, ()):
                template = self.words[name]
                slack = 2 + len(template) // 4
                first = max(0, at - place - slack)
                pairs = aligned(words[first:at - place + len(template) + slack], template)
                if pairs and len(pairs) >= self.min_coverage * len(template) and self.identifies(name, pairs):
                    hits.add((-len(pairs), marks[first + pairs[0][0]].start(), marks[first + pairs[-1][0]].end(), name))
        kept: list[tuple[str, float, int, int]] = []
        for matched, start, end, name in sorted(hits):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, -matched / len(self.words[name]), start, end))
        return sorted(kept, key=lambda hit: hit[2])


_FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
                                   T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def licenses(text: str = "text", templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> Column:
    """The licence statements in a text column: array of (license, coverage, start, end), empty if there are none.

    ``start`` and ``end`` are character offsets; ``coverage`` is the share of the
    template's words that the text matches in order. Words in braces in a template
    must be matched whatever the coverage. NULL and empty texts have none.
    """
    scanner = Scanner(templates or TEMPLATES, min_coverage)

    @F.pandas_udf(_FOUND)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([scanner.scan(t) for t in texts], dtype=object)

    return found(F.col(f"`{text}`"))
