"""Find license notices in documents and say how much of each is there, and where."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.alignment import Postings, align, dense_bands
from liftlake.llm.textarrays import IS_MARK, chunks, windows

_GNU = [
    ("GPL-1.0", "GNU General Public License", "1"), ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_GNU_FILE = "This program is free software: you can redistribute it and/or modify it under the terms of the [{0} as published] by the Free Software Foundation, "
_GNU_NOTICES = [
    ("only", "This work is licensed under the [{0}, version {1}]"),
    ("only", "This work is licensed under the [{0} v{1}]"),
    ("only", "This work is licensed under [version {1} of the {0}]"),
    ("or-later", "This work is licensed under the [{0}, version {1} or later]"),
    ("or-later", "This work is licensed under the [{0} v{1} or later]"),
    ("or-later", "This work is licensed under the [{0}, version {1}] or (at your option) [any later version]"),
    ("only", _GNU_FILE + "[version {1}] of the License"),
    ("or-later", _GNU_FILE + "either [version {1} of] the License, or (at your option) [any later version]"),
]
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products] derived from this software"
_BSD_ADVERTS = "3. All [advertising materials mentioning features] or use of this software must display the following acknowledgement "
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Common license notices by SPDX identifier: short statements and the notices put in source files.  Words in
#: brackets tell licenses apart and must be in the text exactly, with none between them.
TEMPLATES = [
    ("MIT", "Released under the [MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    *[(f"{name}-{kind}", notice.format(title, version)) for name, title, version in _GNU for kind, notice in _GNU_NOTICES],
    ("BSD-2-Clause", _BSD.split(":")[0]),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + "3. " + _BSD_NAMES),
    ("BSD-4-Clause", _BSD + _BSD_ADVERTS + "4. " + _BSD_NAMES),
    ("ISC", _ISC),
    ("ISC", _ISC + ", [provided that the above copyright notice] and this permission notice appear in all copies"),
    ("0BSD", _ISC + ". [THE SOFTWARE IS PROVIDED] \"AS IS\""),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("MPL-2.0", "Licensed under the [Mozilla Public License, Version 2.0]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *[(f"EPL-{v}", f"made available under the terms of the [Eclipse Public License {mark}{v}]") for v in ("1.0", "2.0") for mark in ("", "v", "v. ")],
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
     "for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under [CC0 1.0]"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    *[(f"CC-{kind}-{v}", f"Licensed under [CC {kind} {v}]") for kind in _CC for v in ("2.0", "2.5", "3.0", "4.0")],
    *[(f"CC-{kind}-{v}", f"Licensed under a [Creative Commons {title} {v}]") for kind, title in _CC.items() for v in ("2.0", "2.5", "3.0", "4.0")],
]
#: Fingerprints are runs of three words, the least of each two neighbours; a shared run of four words always has one.
RUN, WINNOW = 3, 2
FOUND = "array<struct<license: string, coverage: double, first_word: int, last_word: int>>"


def winnow(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least value of every WINNOW neighbours in the same text, with the index of its first word."""
    if len(values) < WINNOW:
        return values, first
    near = np.lib.stride_tricks.sliding_window_view(values, WINNOW)
    least = np.arange(len(near)) + np.argmin(near, 1)
    # Where a text ends, the window crosses into the next one; both its values are kept.
    crossing = np.flatnonzero(np.diff(first) > 1)
    chosen = np.zeros(len(values), bool)
    chosen[least] = chosen[crossing] = chosen[crossing + 1] = True
    return values[chosen], first[chosen]


def exact_phrases(template: str) -> list[bytes]:
    """The word hashes of each bracketed phrase."""
    phrases = pa.array(re.findall(r"\[(.*?)\]", template.lower()), pa.string())
    return [chunk.word_hashes().tobytes() for chunk in chunks(phrases, 1, breaks=IS_MARK)]


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_coverage: float = 0.8) -> DataFrame:
    """Add the column ``licenses`` to the documents: the license notices found in the text.

    Each has the license, the share of the template's words that the text holds in order, and the
    places of the first and last of them among the text's words (runs of letters and digits, from 0).  At least
    ``min_coverage`` of a template must be there, and its bracketed phrases exactly.  Where two notices overlap, the one with more equal words is
    reported, so a more specific notice hides the general one.  A null text has none; every
    repetition of a notice is reported.  The templates are a fixed, small list.
    """
    names = [name for name, _ in templates]
    exact = [exact_phrases(text) for _, text in templates]
    words, runs = [], []
    for chunk in chunks(pa.array([text.lower() for _, text in templates]), breaks=IS_MARK):
        hashes = chunk.word_hashes()
        for i in range(chunk.texts):
            own = hashes[chunk.word_offsets[i] : chunk.word_offsets[i + 1]]
            words.append(own)
            runs.append(winnow(*windows(own, np.array([0, len(own)]), RUN)))
    sizes = np.array([len(w) for w in words])
    steps = np.maximum(2, (sizes * (1 - min_coverage)).astype(int) + 1)
    # Every missing or changed word spoils up to RUN runs, and winnowing keeps about half of the rest.
    least = np.maximum(1, (sizes - RUN + 1 - RUN * (steps - 1)) // (2 * WINNOW))
    index = Postings(
        np.concatenate([v for v, _ in runs]), np.repeat(np.arange(len(runs)), [len(v) for v, _ in runs]), np.concatenate([f for _, f in runs])
    )

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for chunk in chunks(texts, breaks=IS_MARK):
            hashes = chunk.word_hashes()
            values, first = winnow(*windows(hashes, chunk.word_offsets, RUN))
            at, passages, places = index.lookup(values)
            positions = first[at]
            owners = np.searchsorted(chunk.word_offsets, positions, "right") - 1
            hits: dict[int, list[tuple]] = {}
            for text, passage, start in zip(*(x.tolist() for x in dense_bands(owners, positions, passages, places, steps, least))):
                low, high = chunk.word_offsets[text], chunk.word_offsets[text + 1]
                fit = align(words[passage], hashes[low:high], start - int(low), int(2 * steps[passage]) - 1)
                held = hashes[low + fit.start : low + fit.end].tobytes()
                if fit.matched >= min_coverage * sizes[passage] and all(phrase in held for phrase in exact[passage]):
                    hits.setdefault(text, []).append((-fit.matched, fit.start, fit.end, passage))
            for text, notices in hits.items():
                taken: list[tuple[int, int]] = []
                for matched, start, end, passage in sorted(notices):
                    if all(end <= a or b <= start for a, b in taken):
                        taken.append((start, end))
                        found[chunk.first + text].append(
                            {"license": names[passage], "coverage": -matched / sizes[passage], "first_word": start, "last_word": end - 1}
                        )
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return documents.withColumn("licenses", scan(F.lower("text")))
