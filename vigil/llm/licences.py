"""Find licence notices and whole licence texts in texts by similarity to licence templates.

A text is compared with every template by the Dice coefficient of sets of word bigrams,
2 |A and B| / (|A| + |B|), where A are the bigrams of a window: a run of words anywhere in
the text, so a notice may be wrapped or stand within a longer line. A-Z are lower-cased and
punctuation doesn't count, comment signs included.

A window starts where a run of the template's bigrams starts and ends where one ends, within
the greatest length at which the wanted coefficient can be reached. The windows that reach
it are taken in order of shared bigrams times coefficient, so a whole licence text comes
before a notice within it. A window that has half of its bigrams in windows taken before is
left out. A null or empty text has no notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_arrays import ALPHANUMERIC_WORDS, Words, shingle_hashes, slices, text_buffers
from vigil.llm.text_columns import documents

LEAST_DICE = 0.7

# Notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International Public License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License"),
]
# Whole licence texts, in files named after their identifier.
TEXTS = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("vigil.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt"))
TEMPLATES = NOTICES + TEXTS


@dataclass
class Templates:
    """The bigrams of all templates, sorted, and which template has which of them."""

    licences: list[str]
    grams: np.ndarray
    has: np.ndarray
    # Distinct bigrams of each template, and all of them.
    sizes: np.ndarray
    lengths: np.ndarray

    def __post_init__(self) -> None:
        # Most bigrams of a text are in no template, which their last 20 bits nearly always tell.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.grams & np.uint64(0xFFFFF)] = True

    @classmethod
    def of(cls, templates: list[tuple[str, str]]) -> Templates:
        data, bounds = text_buffers(pa.array([t for _, t in templates], pa.string()))
        words = Words(data, bounds, ALPHANUMERIC_WORDS)
        grams, ends = shingle_hashes(words.hashes(), words.bounds, 2)
        distinct, place = np.unique(grams, return_inverse=True)
        has = np.zeros((len(templates), len(distinct)), dtype=bool)
        has[np.repeat(np.arange(len(templates)), np.diff(ends)), place] = True
        return cls([name for name, _ in templates], distinct, has, has.sum(axis=1), np.diff(ends))

    def windows(self, grams: np.ndarray, ends: np.ndarray, least: float) -> list[tuple[float, float, int, int, int]]:
        """(rank, Dice, template, first bigram, end) of all windows that reach ``least``; text i has the bigrams from ends[i] to ends[i + 1]."""
        hits = np.flatnonzero(self.maybe[grams & np.uint64(0xFFFFF)])
        place = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        known = self.grams[place] == grams[hits]
        hits, place = hits[known], place[known]
        text_ends = ends[np.searchsorted(ends, hits, side="right")]
        before, found = None, []
        for k, (size, length) in enumerate(zip(self.sizes.tolist(), self.lengths.tolist(), strict=True)):
            need, longest = int(np.ceil(least / (2 - least) * size - 1e-9)), int((2 - least) / least * length + 1e-9)
            own = self.has[k, place]
            at, stop = hits[own], text_ends[own]
            ends_run = np.append((np.diff(at) != 1) | (np.diff(stop) != 0), True)[: len(at)]
            # A window starts where enough of the template's bigrams follow within its length.
            near = np.flatnonzero(at[need - 1 :] < np.minimum(at + longest, stop)[: max(len(at) - need + 1, 0)])
            near = near[(near == 0) | ends_run[near - 1]]
            if len(near) and before is None:
                # The place of each bigram's last occurrence before, to count distinct ones from any start.
                order = np.argsort(grams, kind="stable")
                before = np.full(len(grams), -1)
                same = grams[order[1:]] == grams[order[:-1]]
                before[order[1:][same]] = order[:-1][same]
            for i in near.tolist():
                first, last = int(at[i]), int(min(at[i] + longest, stop[i]))
                members = at[i : np.searchsorted(at, last)]
                new = before[first:last] < first
                shared = np.cumsum(new[members - first])
                dice = 2 * shared / (np.cumsum(new)[members - first] + size)
                closes = ends_run[i : i + len(members)] & (dice >= least)
                found += [(float(s * d), float(d), k, first, int(end) + 1) for s, d, end in zip(shared[closes], dice[closes], members[closes], strict=True)]
        return found


def best_windows(windows: list[tuple[float, float, int, int, int]], size: int) -> list[tuple[float, float, int, int, int]]:
    """The windows to report, in order of their place among ``size`` bigrams."""
    covered, taken = bytearray(size), []
    for window in sorted(windows, key=lambda w: (-w[0], -w[1], w[3], w[2])):
        first, end = window[3:]
        if 2 * covered.count(1, first, end) < end - first:
            covered[first:end] = b"\x01" * (end - first)
            taken.append(window)
    return sorted(taken, key=lambda w: w[3:])


def notices(templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> Column:
    """A column function of a text column: array<struct<line, licence, dice>>, the notices with the lines they start in."""
    known = Templates.of(templates)

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in texts:
            data, bounds = text_buffers(text)
            found: list[list[dict]] = [[] for _ in range(len(text))]
            for first, last in slices(bounds):
                part, own = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                words = Words(part, own, ALPHANUMERIC_WORDS)
                grams, ends = shingle_hashes(words.hashes(), words.bounds, 2)
                taken = best_windows(known.windows(grams, ends, least), len(grams))
                breaks = np.flatnonzero(part == ord("\n")) if taken else None
                for _, dice, k, start, _ in taken:
                    doc = int(np.searchsorted(ends, start, side="right")) - 1
                    byte = words.starts[words.bounds[doc] + start - ends[doc]]
                    line = np.searchsorted(breaks, byte) - np.searchsorted(breaks, own[doc])
                    found[first + doc].append({"line": int(line), "licence": known.licences[k], "dice": dice})
            yield pa.array(found, pa.list_(pa.struct([("line", pa.int32()), ("licence", pa.string()), ("dice", pa.float64())])))

    scan.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scan, "array<struct<line: int, licence: string, dice: double>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: doc_id, licences (distinct, sorted), notices (line from 0, licence, dice)."""
    scanned = documents(spark, data_dir).select("doc_id", notices()(F.col("text").cast("string")).alias("notices"))
    return scanned.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")
