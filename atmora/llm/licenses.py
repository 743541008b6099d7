"""License notices in documents, found by how well a license's wording compresses them.

Blocks of text around cue words are compressed with each license's usual wording
as the dictionary.  The wordings that save enough are ranked by their savings
and compared with the block word by word, across line breaks and within longer
lines.  A notice may differ a little, but in no number and no license's name.
Where several wordings fit the same words, the one that saves most has them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmora.llm.arrow_text import slices

#: Usual wordings of notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License 2.0"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

#: Words that every notice has one of.
CUES = r"(?i)licen[cs]|permission|redistribution|public\W+domain|free\W+software"

_CUE = re.compile(CUES)
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
#: Words that tell one license from another.
_NAME = re.compile(r"mit|apache|gnu|lesser|affero|mozilla|bsd|cc0?|by-[a-z-]+|attribution.*|noncommercial|sharealike|noderiv\w*")
#: Half the lengths of the blocks, in words; a template goes with the first that holds it.
_SPANS = (8, 32, 128)
_LEVEL = 19


class Notice(NamedTuple):
    line: int
    license: str
    saved: float
    differing_words: int
    notice: str


class Template(NamedTuple):
    license: str
    words: list[str]
    names: set[str]
    cues: list[int]
    span: int
    compressor: zstandard.ZstdCompressor
    own_gain: int


def _cues(text: str, starts: list[int]) -> list[int]:
    """The words, by number, in which a cue starts."""
    return sorted({bisect_right(starts, m.start()) - 1 for m in _CUE.finditer(text)})


def _size(data: bytes) -> int:
    return len(zstandard.ZstdCompressor(level=_LEVEL).compress(data))


def _has_digit(word: str) -> bool:
    return any(ch.isdigit() for ch in word)


@cache
def _templates() -> list[Template]:
    found = []
    short = [(name, f"SPDX-License-Identifier: {name}") for name in dict(TEMPLATES)]
    for name, text in (*TEMPLATES, *short):
        words = _WORD.findall(text.lower())
        plain = " ".join(words).encode()
        raw = zstandard.ZstdCompressionDict(plain, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=_LEVEL)
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=raw)
        cues = _cues(text, [m.start() for m in _WORD.finditer(text)])
        names = {w for w in words if _NAME.fullmatch(w) or _has_digit(w)}
        span = next(n for n in _SPANS if n >= 1.2 * len(words))
        own_gain = _size(plain) - len(compressor.compress(plain))
        found.append(Template(name, words, names, cues, span, compressor, own_gain))
    return found


def ranked(block: list[str], span: int, least_saved: float) -> list[Template]:
    """The templates of a span that save enough of a block of words, largest saving first.

    Enough is ``least_saved`` of what a template saves of its own text.
    """
    data = " ".join(block).encode()
    plain = _size(data)
    gains = [(plain - len(t.compressor.compress(data)), t) for t in _templates() if t.span == span]
    return [t for gain, t in sorted(gains, key=lambda g: -g[0]) if gain >= least_saved * t.own_gain]


def _compare(template: list[str], words: list[str], most: int) -> tuple[int, int, int] | None:
    """Differing words, and where in ``words`` the template's text starts and ends; None above ``most`` or if a name or number differs."""
    codes = SequenceMatcher(None, template, words, autojunk=False).get_opcodes()
    equal = [c for c in codes if c[0] == "equal"]
    if not equal:
        return None
    first, last = equal[0][3], equal[-1][4]
    count, changed = 0, []
    for tag, a, b, c, d in codes:
        if tag == "equal":
            continue
        # What stands before the template's first word and after its last is not the notice's.
        c, d = (c, d) if first <= c and d <= last and c < last else (c, c)
        count += max(b - a, d - c)
        changed += [*template[a:b], *words[c:d]]
    # Where the template has no number, those in the text number its clauses.
    numbered = any(map(_has_digit, template))
    if count > most or any(_NAME.fullmatch(w) or numbered and _has_digit(w) for w in changed):
        return None
    return count, first, last


def _matches(template: Template, words: list[str], cues: list[int], most_different: float) -> Iterator[tuple[int, int, int]]:
    """Differing words, first word and end of each place at ``cues`` that has the template's wording."""
    size = len(template.words)
    most = int(most_different * size)
    known = set(template.words)
    for start in sorted({cue - k for cue in cues for k in template.cues}):
        low = max(0, start - most)
        block = words[low : max(0, start + size + most)]
        if sum(w in known for w in block) < size - most or not template.names <= set(block):
            continue
        match = _compare(template.words, block, most)
        if match:
            yield match[0], low + match[1], low + match[2]


def notices(text: str, most_different: float = 0.2, least_saved: float = 0.4) -> list[Notice]:
    """The license notices in a text, in order; line is the one where a notice starts, from 0.

    A template is compared with a block's words only if it saves
    ``least_saved`` of what it saves of its own text, and at most
    ``most_different`` of its words may differ.  Where several fit, the one that
    saves most has the words.  Words before and after the notice don't count.
    """
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    cues = _cues(text, [a for a, _ in places])
    found = set()
    for span in _SPANS:
        # Each block overlaps the next by half, so one of them holds a notice whole.
        for at in sorted({max(0, cue // span - k) for cue in cues for k in (0, 1)}):
            low, high = at * span, min((at + 2) * span, len(words))
            inside = cues[bisect_left(cues, low) : bisect_left(cues, high)]
            for template in ranked(words[low:high], span, least_saved):
                for count, first, last in _matches(template, words, inside, most_different):
                    begin, end = places[first][0], places[last - 1][1]
                    while begin and not text[begin - 1].isspace() and not text[begin - 1].isalnum():
                        begin -= 1
                    while end < len(text) and not text[end].isspace() and not text[end].isalnum():
                        end += 1
                    data = " ".join(words[first:last]).encode()
                    plain = _size(data)
                    gain = plain - len(template.compressor.compress(data))
                    found.add((-gain, count, begin, end, Notice(text.count("\n", 0, begin), template.license, gain / plain, count, text[begin:end])))
    kept: list[tuple[int, int, Notice]] = []
    for _, _, begin, end, notice in sorted(found):
        if all(end <= a or b <= begin for a, b, _ in kept):
            kept.append((begin, end, notice))
    return [notice for *_, notice in sorted(kept)]


def match(block: str, most_different: float = 0.2) -> tuple[str, float, int] | None:
    """License, saved share and differing words of the first notice in a text; None without one."""
    found = notices(block, most_different)
    return found[0][1:4] if found else None


def license_notices(docs: DataFrame, most_different: float = 0.2) -> DataFrame:
    """doc_id, line (where it starts, from 0), license, saved, differing_words and notice for each license notice.

    A notice may be wrapped over lines or be part of a longer one; see
    ``notices`` for what counts.  Null and empty texts have no notices; repeated
    rows give repeated notices.  Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            rows = [(i, *notice) for i, text in zip(ids, texts) for notice in notices(text, most_different)]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("line", pa.int32()), ("license", pa.string()), ("saved", pa.float64()), ("differing_words", pa.int32()), ("notice", pa.string())]
    )
    return docs.where(F.col("text").rlike(CUES)).select("doc_id", "text").mapInArrow(
        run, "doc_id long, line int, license string, saved double, differing_words int, notice string"
    )
