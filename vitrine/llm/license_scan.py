"""Find licence notices in documents by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import mix, word_hashes
from vitrine.llm.texts import texts_of

_GPL = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TERMS = (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
              "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")


def _notices() -> list[tuple[str, str]]:
    """Notices by which works state their licence: (licence, text)."""
    out = [
        ("BSD", _BSD),  # the opening, which all BSD licences share
        ("BSD-2-Clause", _BSD_TERMS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
        ("BSD-3-Clause", _BSD_TERMS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
        ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("all-rights-reserved", "All rights reserved."),
    ]
    for verb in ("Licensed", "Released"):
        out += [(name, f"{verb} under the {title} License.") for name, title in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"))]
        out += [("CC0-1.0", f"{verb} under CC0 1.0."), ("Apache-2.0", f"{verb} under the Apache License, Version 2.0.")]
    for v in ("1.1", "2.0"):
        out.append((f"Apache-{v}", f"Licensed under the Apache License, Version {v} (the \"License\"); you may not use this file except in compliance with the License."))
        out.append((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}."))
    for short, title, versions in (("GPL", "General Public License", "1 2 3"), ("LGPL", "Lesser General Public License", "2.1 3"), ("AGPL", "Affero General Public License", "3")):
        for v in versions.split():
            name = f"{short}-{v if '.' in v else v + '.0'}"
            out += [(name, f"{verb} under the GNU {title}, version {v}.") for verb in ("This work is licensed", "Released")]
            out += [(name, f"{what} is free software: you can redistribute it and/or modify {_GPL.format(title, v)}") for what in ("This program", "This library")]
            out.append((name, f"Licensed under the GNU {title} v{v}."))
    for terms, *titles in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"), ("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
                           ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Non-Commercial-No Derivative Works")):
        for v, port in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            out.append((f"CC-{terms}-{v}", f"Licensed under CC {terms} {v}."))
            out += [(f"CC-{terms}-{v}", f"This work is licensed under a Creative Commons {title} {v} {port} License.") for title in titles]
    return out


NOTICES = _notices()
# Words that tell variants apart: a match has those of its notice and no others. It also has the notice's numbers.
VARIANTS = frozenset("noncommercial commercial nc sharealike alike sa noderivatives noderivs derivative nd lesser affero endorse".split())
TEXTS_AT_ONCE = 500


def _bigrams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed pairs of neighbouring words in order of place and where each text's begin; the same for its words."""
    words, starts = word_hashes(texts, split_punctuation=True)
    inside = np.ones(max(0, len(words) - 1), bool)
    joins = starts[(starts > 0) & (starts < len(words))]
    inside[joins - 1] = False
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
    return pairs, np.concatenate([[0], np.cumsum(inside)])[np.minimum(starts, len(inside))], words, starts


class Notice:
    """A notice's distinct bigrams, and the words that a match must or must not have."""

    def __init__(self, name: str, pairs: np.ndarray, text: str):
        own = set(re.findall("[^\\W_]+", text.lower()))
        numbers = {w for w in own if re.fullmatch("v?[0-9]+", w)}
        hashed = lambda words: word_hashes([" ".join(sorted(words)).encode()])[0]
        self.name, self.pairs, self.length = name, np.unique(pairs), len(pairs)
        self.needed, self.barred = hashed(own & VARIANTS | numbers), hashed(VARIANTS - own)

    def matches(self, pairs: np.ndarray, words: np.ndarray, least: float) -> Iterator[tuple[int, float, int]]:
        """Windows of the notice's length with a Dice coefficient of at least `least`: shared bigrams, coefficient, start."""
        length, own = self.length, len(self.pairs)
        hits = np.flatnonzero(np.isin(pairs, self.pairs))
        # However the window lies, at most `near` of its bigrams can be the notice's.
        near = np.searchsorted(hits, hits + length) - np.arange(len(hits))
        for at in hits[2 * near >= least * (own + near)].tolist():
            window = np.unique(pairs[at:at + length])
            shared = int(np.isin(window, self.pairs, assume_unique=True).sum())
            dice = 2 * shared / (own + len(window))
            slack = 2 + length // 4  # added words push others out of the window
            if (dice >= least and not np.isin(words[at:at + length + 1], self.barred).any()
                    and np.isin(self.needed, words[max(0, at - slack):at + length + 1 + slack]).all()):
                yield shared, dice, at


def _stated(notices: list[Notice], pairs: np.ndarray, words: np.ndarray, least: float) -> dict[str, tuple[float, int]]:
    """Best match of each licence. Where notices of several match one place, only the one that shares most with it counts."""
    found = sorted(((-shared, -dice, at, k) for k, n in enumerate(notices) for shared, dice, at in n.matches(pairs, words, least)))
    taken, out = np.full(len(pairs), -1), {}
    names = sorted({n.name for n in notices})
    for _, dice, at, k in found:
        name, place = notices[k].name, taken[at:at + notices[k].length]
        number = names.index(name)
        if 2 * ((place >= 0) & (place != number)).sum() > len(place):
            continue
        place[place < 0] = number
        if -dice > out.get(name, (0.0, 0))[0]:
            out[name] = (-dice, at)
    return out


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licences that a document's text states: doc_id, license, dice, word_pos (where the best match starts).

    Text and notices are lower-cased, without ASCII punctuation and split at white space.
    A notice is found where a window of its length has a Dice coefficient of at least
    `least` with it and the words that tell it from its variants, such as version or
    NonCommercial; of licences found at one place the closest counts. A notice that shares too few bigrams with a text for that, given its
    size, is not compared. One row per document and licence with its best match; null,
    empty and unlicensed texts have no row.
    """
    notices = notices or NOTICES
    pairs, begins, *_ = _bigrams([text.lower().encode() for _, text in notices])
    templates = [Notice(name, pairs[begins[k]:begins[k + 1]], text) for k, (name, text) in enumerate(notices) if begins[k] < begins[k + 1]]
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *(t.pairs for t in templates)]))
    has = np.array([np.isin(known, t.pairs, assume_unique=True) for t in templates]).reshape(len(templates), len(known))
    sizes = has.sum(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            pairs, begins, words, starts = _bigrams(part["text"].to_pylist())
            ids, rows = part["doc_id"].to_pylist(), []
            hits = np.flatnonzero(np.isin(pairs, known))
            places = np.searchsorted(known, pairs[hits])
            texts, firsts = np.unique(np.searchsorted(begins, hits, side="right") - 1, return_index=True)
            for k, own in zip(texts.tolist(), np.split(places, firsts[1:])):
                overlap = has[:, np.unique(own)].sum(1)
                close = np.flatnonzero(2 * overlap >= least * (sizes + overlap)).tolist()
                found = _stated([templates[i] for i in close], pairs[begins[k]:begins[k + 1]], words[starts[k]:starts[k + 1]], least) if close else {}
                rows += [(ids[k], name, *best) for name, best in found.items()]
            columns = list(zip(*rows)) if rows else [[]] * 4
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "dice", "word_pos"])

    texts = texts_of(docs).withColumn("text", F.lower("text").cast("binary"))
    return texts.mapInArrow(scan, "doc_id long, license string, dice double, word_pos long")
