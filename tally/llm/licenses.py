"""Find licence notices in texts by MinHash bands over overlapping windows.

Every template is compared with windows as long as itself, and with whole texts that are shorter but could hold
enough of it.  Windows that share a band with a template are candidates.  A notice with
0.8 of its shingles, halfway between two windows, has a Jaccard similarity of 0.58 with the nearer one;
``BANDS`` bands of one minimum each miss that about once in a million times.
Candidates are confirmed by the exact share of the template's shingles they hold.  Notices that differ in a version or a
name resemble each other, so of templates found at the same place only the best one counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import IS_MARK, mix, shingles, split_words, text_blocks
from tally.sources.files import read_table

BANDS, SHINGLE_WORDS = 16, 5

CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
# Public licence notices, as files and pages carry them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *(
        (f"CC-{code}-4.0", f"This work is licensed under {article} Creative Commons {terms} 4.0 International License.")
        for code, terms in CREATIVE_COMMONS
        for article in ("a", "the")
    ),
]
# A licence whose notice begins with that of another one.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}


def _keys() -> np.ndarray:
    return mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _bands(hashes: np.ndarray, windows: dict[int, np.ndarray]) -> Iterator[dict[int, np.ndarray]]:
    """Band by band, the least keyed hash of every window, for starts by window length.

    Minima over powers of two are computed once for all lengths; two that overlap cover any length between.
    """
    longest = max(windows, default=0)
    for key in _keys():
        low, width, found = hashes * key, 1, {}
        while width <= longest:
            for length, starts in windows.items():
                if width <= length < 2 * width:
                    found[length] = np.minimum(low[starts], low[starts + length - width])
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        yield found


def _hashed(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for block in text_blocks(texts):
        n = len(block.offsets) - 1
        yield block.first, n, *shingles(split_words(block, lower=True, breaks=IS_MARK), SHINGLE_WORDS, n, short=False)


def _best_names(hits: list[tuple[float, int, int, str]]) -> list[tuple[str, float]]:
    """Licences among (share held, start, end, name), without those that another one outdoes at the same place."""
    kept: list[tuple[float, int, int, str]] = []
    for hit in sorted(hits, reverse=True):
        held, start, end, _ = hit
        rivals = (k for k in kept if k[0] > held and 2 * (min(end, k[2]) - max(start, k[1])) > min(end - start, k[2] - k[1]))
        if next(rivals, None) is None:
            kept.append(hit)
    names: dict[str, float] = {}
    for held, _, _, name in kept:
        names[name] = max(held, names.get(name, 0.0))
    covered = {EXTENDS.get(name) for name in names}
    return sorted((name, held) for name, held in names.items() if name not in covered)


def _matches(batches: Iterator[pa.RecordBatch], templates: list[tuple[str, str]], least: float) -> Iterator[pa.RecordBatch]:
    by_length: dict[int, list[tuple[str, np.ndarray, list[np.uint64]]]] = {}
    for name, text in templates:
        ((_, _, hashes, _),) = _hashed(pa.array([text]))
        keys = [band[len(hashes)][0] for band in _bands(hashes, {len(hashes): np.zeros(1, int)})]
        by_length.setdefault(len(hashes), []).append((name, hashes, keys))
    for batch in batches:
        for first, n, hashes, owner in _hashed(batch.column("text")):
            found: dict[int, list[tuple[float, int, int, str]]] = {}
            at = np.arange(len(hashes))
            bounds = np.searchsorted(owner, np.arange(n + 1))
            sizes, place, left = np.diff(bounds), at - bounds[:-1][owner], bounds[1:][owner] - at
            windows, hits = {}, set()
            for length, group in by_length.items():
                starts = at[(left >= length) & ((place % max(1, length // 8) == 0) | (left == length))]
                if len(starts):
                    windows[length] = starts
                short = bounds[:-1][(sizes < length) & (sizes >= least * length)]
                hits.update((length, t, int(s)) for t in range(len(group)) for s in short)
            for k, bands in enumerate(_bands(hashes, windows)):
                for length, band in bands.items():
                    for t, (_, _, keys) in enumerate(by_length[length]):
                        hits.update((length, t, int(s)) for s in windows[length][band == keys[k]])
            for length, t, start in hits:
                name, wanted, _ = by_length[length][t]
                step = max(1, length // 8)
                low, high = bounds[owner[start]], bounds[owner[start] + 1]
                near = hashes[max(low, start - step) : min(high, start + length + step)]
                held = float(np.isin(wanted, near).mean())
                if held >= least:
                    found.setdefault(int(owner[start]), []).append((held, start, start + length, name))
            rows = [_best_names(found.get(k, [])) for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n),
                    pa.array([[name for name, _ in row] for row in rows], pa.list_(pa.string())),
                    pa.array([max((held for _, held in row), default=0.0) for row in rows], pa.float64()),
                ],
                names=["doc_id", "licenses", "containment"],
            )


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """The licences whose notices a text holds: ``doc_id``, ``licenses`` (sorted names), ``containment`` (best share).

    ``templates`` are (name, notice of five words or more).  A window holds a notice if it has ``least`` of its
    five-word shingles; case and punctuation don't count.  Null and empty texts hold none.  One row per row of ``docs``, whose
    other columns are ignored; ids may be missing or repeated.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _matches(batches, templates, least), f"doc_id {id_type}, licenses array<string>, containment double"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents")).withColumn("licensed", F.size("licenses") > 0)
