"""Find licence notices in documents.

Documents are read as words of letters and digits.  Notices of similar length
are looked for in windows that overlap so far that each occurrence lies whole
inside one of them.  A window keeps the smallest value of each of 32 hash
functions over its five-word shingles; a notice in the window makes up at least
a quarter of the shingles there, so that all 32 values differ in one case out
of 10,000 at most.  Wherever one value agrees, the share of the notice's
shingles in the window is counted exactly, each weighted by how few notices
have it: what tells two licences apart counts most.  Notices under five words
are looked up as a whole.

Licences share much of their wording, so that one passage can hold enough of
several notices.  Each place of a text counts only for the notice that it holds
best.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.batches import in_batches, rows_of
from clickwise.llm.shingles import mix, plain_words, shingle_hashes, stretches

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
NOTICES = (
    # Common licence notices: SPDX identifier and wording.
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    *((name, f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation{mark.replace(':', ',')} either version {version}")
      for name, work, kind, mark, version in (
          ("GPL-1.0", "program", "General", ";", "1, or (at your option) any later version"),
          ("GPL-2.0", "program", "General", ";", "2 of the License"),
          ("GPL-3.0", "program", "General", ":", "3 of the License"),
          ("LGPL-2.0", "library", "Library General", ";", "2 of the License"),
          ("LGPL-2.1", "library", "Lesser General", ";", "2.1 of the License"),
          ("LGPL-3.0", "program", "Lesser General", ":", "3 of the License"),
          ("AGPL-3.0", "program", "Affero General", ":", "3 of the License"))),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "Released under the CC0 1.0 Universal Public Domain Dedication."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License.") for code, words in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT MIT-0 Apache-2.0 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-1.1 MPL-2.0 BSD-2-Clause BSD-3-Clause ISC CC0-1.0 "
        "CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-NC-ND-4.0").split()),
)

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
HASHES = 32
_FACTORS = mix(np.arange(HASHES, dtype=np.uint64), 11) | np.uint64(1)


def _least(shingles: np.ndarray) -> np.ndarray:
    """Value of each hash function for each shingle."""
    return (shingles[:, None] * _FACTORS >> np.uint64(32)).astype(np.uint32)


class NoticeIndex:
    """Notices by length class, with their smallest hash values; those shorter
    than a shingle by their number of words."""

    def __init__(self, notices):
        self.notices = [(name, text, plain_words(text)) for name, text in notices]
        shingles = [shingle_hashes(words, SHINGLE_WORDS) for _, _, words in self.notices]
        spread = Counter(s for own in shingles for s in set(own.tolist()))
        self.weights = [{s: 1 / spread[s] for s in own.tolist()} for own in shingles]
        self.longest = max(len(words) for _, _, words in self.notices)
        self.short: dict[int, dict[int, list[int]]] = {}
        self.classes: dict[int, list[int]] = {}
        for number, own in enumerate(shingles):
            size = len(self.notices[number][2])
            if size >= SHINGLE_WORDS:
                self.classes.setdefault(1 << max(0, len(own).bit_length() - 2), []).append(number)
            elif size:
                self.short.setdefault(size, {}).setdefault(int(own[0]), []).append(number)
        self.known, self.rows, self.having = {}, {}, {}
        for step, numbers in self.classes.items():
            known, having = np.zeros((HASHES, 1 << 16), bool), defaultdict(list)
            for number in numbers:
                known[np.arange(HASHES), _least(shingles[number]).min(axis=0) & 0xFFFF] = True
                for shingle in self.weights[number]:
                    having[shingle].append(number)
            self.known[step], self.having[step] = known, having
            # As many steps in a row as cover the longest notice of the class
            # wherever it begins.
            self.rows[step] = max(-(-len(shingles[n]) // step) for n in numbers) + (step > 1)

    def share(self, number: int, held: dict[int, int]) -> float:
        """Weighted share of a notice's shingles among those ``held``, by place."""
        weights = self.weights[number]
        return min(1.0, sum(weights[s] for s in set(held.values())) / sum(weights.values()))

    def search(self, words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, dict[int, int]]]:
        """(position of the document, notice, its shingles by place) for each
        window that holds a notice."""
        for size, wanted in self.short.items():
            if len(words) >= size:
                whole = shingle_hashes(words, size)
                for at in np.flatnonzero(np.isin(whole, np.array(list(wanted), np.uint64)) & (owner[: len(whole)] == owner[size - 1 :])).tolist():
                    for number in wanted[int(whole[at])]:
                        yield int(owner[at]), number, {at: int(whole[at])}
        if len(words) < SHINGLE_WORDS:
            return
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        values = _least(shingles)
        values[owner[SHINGLE_WORDS - 1 :] != owner[: len(shingles)]] = 0xFFFFFFFF
        for step, having in self.having.items():
            # Smallest values of steps, then of windows of several steps.
            least, row = np.minimum.reduceat(values, np.arange(0, len(values), step), axis=0), self.rows[step]
            window = least.copy()
            for k in range(1, row):
                np.minimum(window[:-k], least[k:], out=window[:-k])
            hit = np.zeros(len(window), bool)
            for j in range(HASHES):
                hit |= self.known[step][j][window[:, j] & 0xFFFF]
            for at in (np.flatnonzero(hit) * step).tolist():
                found = defaultdict(dict)
                for i, shingle in enumerate(shingles[at : at + row * step].tolist(), at):
                    if shingle in having and owner[i] == owner[i + SHINGLE_WORDS - 1]:
                        for number in having[shingle]:
                            found[int(owner[i]), number][i] = shingle
                for (document, number), held in found.items():
                    if self.share(number, held) >= LEAST_CONTAINED:
                        yield document, number, held

    def best(self, found: list[tuple[int, dict[int, int]]]) -> Iterator[tuple[int, float]]:
        """(notice, contained share) of the notices found in one document, the
        best and longest first; each place counts for one of them."""
        taken = set()
        for number, held in sorted(found, key=lambda f: (-self.share(*f), -len(self.notices[f[0]][2]), f[0])):
            free = {at: s for at, s in held.items() if at not in taken}
            if free and (share := self.share(number, free)) >= LEAST_CONTAINED:
                taken.update(free)
                yield number, share


def find_licenses(docs: DataFrame, notices=NOTICES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that documents name: ``doc_id``, ``license``, ``notice`` (the
    wording that matched best) and ``contained`` (0.8 to 1), one row for each
    document and licence.

    Case and punctuation are ignored.  Where notices overlap, the one contained
    best counts, of equal ones the longest.  NULL and blank texts and rows without
    an id give no row; repeated rows give one.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("notice", pa.string()), ("contained", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value

        def found():
            texts = ((doc_id, plain_words(text)) for doc_id, text in rows_of(batches))
            key, held = None, []
            for keys, starts, owner, words in stretches(texts, 2 * known.longest + SHINGLE_WORDS):
                parts = defaultdict(list)
                for document, number, places in known.search(words, owner):
                    parts[document].append((number, places))
                first = np.searchsorted(owner, np.arange(len(keys))).tolist()
                for document, start in enumerate(starts):
                    if not start:
                        yield from ((key, *known.notices[n][:2], share) for n, share in known.best(held))
                        key, held = keys[document], []
                    move = start - first[document]
                    held += [(n, {at + move: s for at, s in places.items()}) for n, places in parts.get(document, ())]
            yield from ((key, *known.notices[n][:2], share) for n, share in known.best(held))

        return in_batches(found(), schema)

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .where("doc_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(search, "doc_id bigint, license string, notice string, contained double")
        .groupBy("doc_id", "license").agg(F.max(F.struct("contained", "notice")).alias("best"))
        .select("doc_id", "license", "best.notice", "best.contained")
    )
