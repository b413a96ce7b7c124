"""Licence notices in documents, found by MinHash over overlapping windows of text.

Every notice is indexed by windows of 1, 2, 4, ... word n-grams, the longest that fit
into it. Documents are read in windows of the same lengths that overlap by three
quarters. A window's signature is its smallest n-gram under each of several hash
functions; one signature value in common with a notice's window retrieves the
notice. There are enough hash functions that a copy is almost surely retrieved
even where a third of its words differ. Every retrieved notice is then checked
exactly, against all n-grams of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.batches import bound_batches
from bankpulse.llm.shingles import WORDS
from bankpulse.llm.words import Words, blocks, mix, split_words

#: The least part of a notice's n-grams that a document must have, in hundredths.
LEAST_PERCENT = 75

#: N-grams of the longest windows.
LONGEST_WINDOW = 32

_BSD_END = "and/or other materials provided with the distribution."
_BSD_NAMES = "may be used to endorse or promote products derived from this software without specific prior written permission."
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices that are looked for unless others are given.
NOTICES = {
    "0BSD": "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (file header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "Apache-2.0 (text)": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and conditions for use, reproduction, and distribution "
        "as defined by Sections 1 through 9 of this document."
    ),
    "BSD (opening)": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "BSD-2-Clause": f"{_BSD_END} THIS SOFTWARE IS PROVIDED",
    "BSD-3-Clause": f"{_BSD_END} 3. Neither the name of the copyright holder nor the names of its contributors {_BSD_NAMES}",
    "BSD-3-Clause (unnumbered)": f"{_BSD_END} * Neither the name of the copyright holder nor the names of its contributors {_BSD_NAMES}",
    "BSD-3-Clause (author)": f"{_BSD_END} 3. The name of the author may not be used to endorse or promote products derived from this software",
    "BSD-4-Clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
        "and transmit the Software"
    ),
    "BSL-1.0 (file header)": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0 (link)": "creativecommons.org/publicdomain/zero/1.0",
    "CC0-1.0 (text)": "Creative Commons Legal Code CC0 1.0 Universal",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": "Released under the MIT License.",
    "MIT (licensed)": "Licensed under the MIT License.",
    "MIT (permission)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0 (text)": (
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely"
    ),
}

#: Parts of a notice that a document must have without any change, as they tell it from similar notices.
TELLING_PARTS = {
    "BSD-2-Clause": ["with the distribution. THIS SOFTWARE IS PROVIDED"],
    "BSD-3-Clause": ["with the distribution. 3. Neither the name of"],
    "BSD-3-Clause (unnumbered)": ["with the distribution. Neither the name of"],
    "BSD-3-Clause (author)": ["with the distribution. 3. The name of"],
    "GPL-3.0": ["under the GNU General Public License, version 3"],
    "0BSD": ["fee is hereby granted. THE SOFTWARE IS PROVIDED"],
    "ISC": ["or without fee is hereby granted, provided that"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "MPL-2.0 (text)": ["Mozilla Public License Version 2.0"],
}

for _code, _name in _CREATIVE_COMMONS.items():
    NOTICES[f"CC-{_code}-4.0"] = f"Licensed under CC {_code} 4.0."
    NOTICES[f"CC-{_code}-4.0 (name)"] = f"Creative Commons {_name} 4.0 International"
    NOTICES[f"CC-{_code}-4.0 (link)"] = f"creativecommons.org/licenses/{_code}/4.0"
    for _kind in ("", " (name)", " (link)"):
        TELLING_PARTS[f"CC-{_code}-4.0{_kind}"] = [NOTICES[f"CC-{_code}-4.0{_kind}"]]

for _code, _name, _version, _date in (
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
):
    _terms = f"the terms of the GNU {_name}"
    NOTICES[f"{_code} (file header)"] = (
        f"is free software: you can redistribute it and/or modify it under {_terms} as published by the Free Software "
        f"Foundation, either version {_version} of the License, or (at your option) any later version."
    )
    TELLING_PARTS[f"{_code} (file header)"] = [_terms, f"Foundation, either version {_version} of the License"]
    NOTICES[f"{_code} (only)"] = (
        f"is free software: you can redistribute it and/or modify it under {_terms} as published by the Free Software "
        f"Foundation, version {_version}"
    )
    TELLING_PARTS[f"{_code} (only)"] = [_terms, f"Free Software Foundation, version {_version}"]
    NOTICES[f"{_code} (text)"] = f"GNU {_name} Version {_version}, {_date}"
    TELLING_PARTS[f"{_code} (text)"] = [NOTICES[f"{_code} (text)"]]


def functions_needed(similarity: float, probability: float) -> int:
    """Hash functions after which sets of this similarity have shared a smallest value with this probability."""
    return math.ceil(math.log(1 - probability) / math.log(1 - similarity))


#: A changed copy that no window lines up with still has this similarity to some window of its notice.
FUNCTIONS = functions_needed(similarity=0.4, probability=0.9999)

_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def window_signatures(ngrams: np.ndarray, offsets: np.ndarray, width: int, step: int, factor: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hashed n-gram of each window, and the text of each window.

    Windows start every step n-grams; those at a text's end hold what is left.
    width must be a multiple of step.
    """
    counts = -(-np.diff(offsets) // step)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(text):
        return np.zeros(0, np.uint64), text
    places = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = np.minimum.reduceat(ngrams * factor, offsets[text] + places * step) if step > 1 else ngrams * factor
    window = least.copy()
    for later in range(1, width // step):
        same = text[later:] == text[:-later]
        np.minimum(window[:-later], np.where(same, least[later:], window[:-later]), out=window[:-later])
    return window, text


def _words(texts: pa.Array) -> Words:
    return split_words(texts, fold_case=True, split_at_marks=True)


class NoticeIndex:
    """Signatures and n-grams of notices. A notice, and each of its telling parts, needs at least WORDS words."""

    def __init__(self, notices: Mapping[str, str], telling_parts: Mapping[str, Sequence[str]]):
        self.names = sorted(notices)
        words = _words(pa.array([notices[name] for name in self.names], pa.string()))
        parts = [_words(pa.array([*telling_parts.get(name, ())], pa.string())) for name in self.names]
        if any(len(x.counts) and x.counts.min() < WORDS for x in (words, *parts)):
            raise ValueError(f"a notice or a part of it has fewer than {WORDS} words")
        self.telling = [np.unique(x.windows(WORDS)[0]) for x in parts]
        ngrams, offsets = words.windows(WORDS)
        self.sets = [np.unique(ngrams[start:end]) for start, end in zip(offsets[:-1], offsets[1:], strict=True)]
        widths = [min(LONGEST_WINDOW, 1 << (int(n).bit_length() - 1)) for n in np.diff(offsets)]
        #: For each width and hash function, the signature values in order and the notice of each.
        self.signatures = {}
        for width in sorted(set(widths)):
            for function in range(FUNCTIONS if width > 1 else 1):
                values, notice = window_signatures(ngrams, offsets, width, 1, _FACTORS[function])
                own = np.isin(notice, np.flatnonzero(np.array(widths) == width))
                order = np.argsort(values[own], kind="stable")
                self.signatures[width, function] = values[own][order], notice[own][order]

    def find(self, texts: pa.Array, percent: int) -> list[tuple[int, int, float]]:
        """Text, notice and containment of every notice of which a text has at least percent hundredths."""
        ngrams, offsets = _words(texts).windows(WORDS)
        retrieved = set()
        for (width, function), (values, notice) in self.signatures.items():
            windows, text = window_signatures(ngrams, offsets, width, max(1, width // 4), _FACTORS[function])
            likely = np.zeros(1 << 16, bool)
            likely[values >> np.uint64(48)] = True
            maybe = np.flatnonzero(likely[windows >> np.uint64(48)])
            low, high = (np.searchsorted(values, windows[maybe], side) for side in ("left", "right"))
            for hit in np.flatnonzero(high > low):
                retrieved.update((int(text[maybe[hit]]), int(found)) for found in notice[low[hit] : high[hit]])
        found = []
        for text, notice in sorted(retrieved):
            wanted = self.sets[notice]
            own = ngrams[offsets[text] : offsets[text + 1]]
            shared = int(np.isin(wanted, own).sum())
            if 100 * shared >= percent * len(wanted) and np.isin(self.telling[notice], own).all():
                found.append((text, notice, shared / len(wanted)))
        return found


def scan_notices(
    docs: DataFrame,
    notices: Mapping[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = LEAST_PERCENT,
    telling_parts: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per document and licence notice found in it: the id, notice and containment (0 to 1).

    containment is the part of the notice's five-word n-grams that the document
    has anywhere; A-Z count as a-z, and punctuation and comment marks only
    separate words. telling_parts, by notice, must be there unchanged; those of
    NOTICES are TELLING_PARTS. Whole texts are read. Null and empty texts
    have no notices. Rows that repeat an id are reported once each. Other
    columns are not read. The notices must fit in memory; they are sent to all
    tasks.
    """
    bound_batches(docs.sparkSession)
    index = NoticeIndex(NOTICES, TELLING_PARTS) if notices is None else NoticeIndex(notices, telling_parts or {})
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"]):
                rows = batch[part]
                found = index.find(rows["text"], percent)
                ids = rows["id"].take(pa.array([text for text, _, _ in found], pa.int64()))
                names = pa.array([index.names[notice] for _, notice, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([ids, names, pa.array([share for *_, share in found], pa.float64())], ["id", "notice", "containment"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {kind}, notice string, containment double").withColumnRenamed("id", id_col)
