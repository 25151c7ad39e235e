"""Search of documents for licence notices.

Templates are cut into runs of a few words; the least hash of every two
neighbouring runs is a fingerprint, and an inverted index leads from
fingerprints to templates and positions. Documents are fingerprinted likewise.
A hit names a candidate and the diagonal on which it lies, and an alignment in
a band around that diagonal finds the matched words and their span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import WordHashes, ngram_hashes, offsets_of, slices, text_values
from ledgerlens.sources.tables import read_table

#: Words of a fingerprinted run, and neighbouring runs of which one is kept.
RUN, WINDOW = 3, 2
#: Words by which a match may stray from its diagonal.
BAND = 4
#: Share of a template's words that a report needs.
COVERAGE = 0.75

_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT"
    " LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT"
    " HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT"
    " LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY"
    " THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF"
    " THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    " files (the \"Software\"), to deal in the Software without restriction"
)
_FREE = "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"

#: Notices by which works state their licence, and whole texts of short licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD": _BSD,
    "BSD-2-Clause text": _BSD_2 + _DISCLAIMER,
    "BSD-3-Clause text": (
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
        f" derived from this software without specific prior written permission.{_DISCLAIMER}"
    ),
    "CC0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0 short": "Licensed under CC0 1.0 Universal",
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL"
        " WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE"
        " LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,"
        " WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS"
        " SOFTWARE."
    ),
    "ISC": "Released under the ISC License",
    "MIT": "Released under the MIT License",
    "MIT permission": _MIT,
    "MIT text": (
        f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS"
        " IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A"
        " PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER"
        " LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER"
        " DEALINGS IN THE SOFTWARE."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
for _name, _kind, _work in (("GPL", "", "program"), ("AGPL", "Affero ", "program"), ("LGPL", "Lesser ", "library")):
    TEMPLATES[_name] = f"This work is licensed under the GNU {_kind}General Public License, version 3"
    TEMPLATES[f"{_name} header"] = f"This {_work} {_FREE.format(_kind)}"
for _name, _kind in {
    "BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike",
    "BY-NC-ND": "-NonCommercial-NoDerivatives",
}.items():
    TEMPLATES[f"CC-{_name}"] = f"This work is licensed under a Creative Commons Attribution{_kind} 4.0 International License"
    TEMPLATES[f"CC-{_name} short"] = f"Licensed under CC {_name} 4.0"

#: Words that tell licences with like notices apart.
MARKS = [
    re.compile(rb"\b(?:%s)\b" % words)
    for words in (
        rb"nc|non ?commercial", rb"nd|no ?deriv\w*", rb"sa|share ?alike", rb"affero", rb"(?:lesser|library) general", rb"mit license", rb"isc license", rb"cc0",
        rb"apache license (?:version |v )?2", rb"mozilla public license (?:version |v )?2", rb"neither the names? of",
    )
]

#: ASCII letters become small, other ASCII signs but digits become spaces.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def plain(text: str) -> bytes:
    return text.encode().translate(_PLAIN)


def marks(words: list[bytes]) -> list[bool]:
    """Which of ``MARKS`` a notice has."""
    text = b" ".join(words)
    return [bool(mark.search(text)) for mark in MARKS]


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a word sequence and the positions of their runs."""
    runs = ngram_hashes(words, RUN)
    kept = np.zeros(len(runs), bool)
    for i in range(WINDOW):  # a run is kept if it is the least of a window that holds it
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW) if len(runs) >= WINDOW else runs.reshape(-1, 1)[:0]
        kept[i : i + len(windows)] |= windows.argmin(axis=1) == i
    if len(runs) < WINDOW:
        kept[:] = True
    at = np.flatnonzero(kept)
    return runs[at], at


def align(template: list[bytes], words: list[bytes], start: int) -> tuple[int, int, int]:
    """Best local alignment of a template with ``words`` from about ``start``.

    Matches count 1, other steps -1; the band leaves ``BAND`` words on either
    side. Returns matched words and the span of words, end excluded."""
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, start + i - BAND), min(len(words), start + i + BAND + 1)):
            score, matched, first = above.get(j - 1, (0, 0, j))
            options = [(score + 1, matched + 1, first)] if words[j] == word else [(score - 1, matched, first)]
            options += [(s - 1, m, f) for s, m, f in (above.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j)))]
            row[j] = max(max(options), (0, 0, j + 1))
            if row[j][0] > best[0]:
                best = (*row[j], j + 1)
        above = row
    return best[1], best[2], best[3]


class Templates:
    """Templates with their inverted index of fingerprints."""

    def __init__(self, texts: dict[str, str]):
        self.words = {name: plain(text).split() for name, text in texts.items()}
        self.marks = {name: marks(words) for name, words in self.words.items()}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        hashes = WordHashes()
        for name, words in self.words.items():
            runs, at = winnow(np.array([hashes[w] for w in words], np.uint64))
            for run, place in zip(runs.tolist(), at.tolist()):
                self.index[run].append((name, place))
        self.keys = np.array(sorted(self.index), np.uint64)

    def matches(self, data: bytes, hits: list[tuple[int, int]], coverage: float) -> list[tuple[str, float, int, int]]:
        """Matches in a plain text from hits (fingerprint, position): name,
        coverage and span in bytes. A match has the marks of its template, and
        no others in the place of words that it lacks. Of overlapping matches the one with most
        matched words stays."""
        spans = [m.span() for m in _WORD.finditer(data)]
        words = [data[a:b] for a, b in spans]
        found, seen = [], set()
        for run, at in hits:
            for name, place in self.index[run]:
                if (name, (at - place) // BAND) in seen:
                    continue
                seen.add((name, (at - place) // BAND))
                matched, first, last = align(self.words[name], words, at - place)
                share = matched / len(self.words[name])
                lacking = min(BAND, len(self.words[name]) - matched)
                if share >= coverage and marks(words[max(0, first - lacking) : last + lacking]) == self.marks[name]:
                    found.append((matched, share, name, first, last))
        result, taken = [], []
        for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(last <= a or first >= b for a, b in taken):
                taken.append((first, last))
                result.append((name, share, spans[first][0], spans[last - 1][1]))
        return sorted(result, key=lambda r: r[2])


def scan(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Licence notices in whole texts, one row per match.

    Returns doc_id, license, coverage (share of the template's words) and the
    span begin_char, end_char, end excluded. Documents without a match, null
    and empty texts give no row. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates or TEMPLATES))
    names = ["doc_id", "license", "coverage", "begin_char", "end_char"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hashes = shared.value, WordHashes()
        for batch in batches:
            ids, texts, rows = batch.column(0).to_pylist(), text_values(batch.column(1)), []
            for start, stop in slices(texts):
                data = [plain(text) for text in texts[start:stop]]
                parts = [np.fromiter(map(hashes.__getitem__, d.split()), np.uint64) for d in data]
                ends = offsets_of(np.array([len(p) for p in parts], np.int64))
                runs, at = winnow(np.concatenate(parts))
                hit = np.flatnonzero(np.isin(runs, index.keys))
                owner = np.searchsorted(ends, at[hit], side="right") - 1
                for doc in np.unique(owner).tolist():
                    hits = [(int(runs[h]), int(at[h] - ends[doc])) for h in hit[owner == doc]]
                    for name, share, first, last in index.matches(data[doc], hits, coverage):
                        raw = texts[start + doc].encode()
                        rows.append((ids[start + doc], name, share, len(raw[:first].decode()), len(raw[:last].decode())))
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    schema = "doc_id long, license string, coverage double, begin_char long, end_char long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, tables_dir, "documents"))
