"""Finding license notices in documents with MinHash bands over overlapping windows.

Templates and texts are compared by the hashes of their five-word shingles.  A
notice of fewer words is one shingle of its own length, and texts are hashed at
that length too.  For every template length class, a text is cut into windows twice as long as the
class, overlapping so that any run of that length lies whole in one of them;
only windows that hold a shingle of some template are looked at.
Half of such a window then belongs to the template, so each band (the minimum
under one permutation) agrees with probability one half, and ``BANDS`` bands miss
a notice about once in a million.  For templates of one shingle, every shingle is
a window, and none is missed.  Retrieved templates are verified by exact
containment of their shingles in the text around the window.

Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.session import checkpoint_base

SHINGLE_WORDS = 5
BANDS = 20
CONTAINMENT = 0.8
TABLE_SLOTS = 1 << 16

# Usual opening notices of public licenses, and one license in full.
LICENSE_NOTICES = {
    "All-rights-reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
    " option) any later version",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files",
    "MIT-in-full": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the"
    " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
    " persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and"
    " this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED"
    " \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF"
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS"
    " BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
    " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of a-z and 0-9 after lower-casing."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def shingle_hashes(words: Column, length: int) -> Column:
    """Hashes of all shingles of ``length`` words in order."""
    return F.when(
        F.size(words) >= length,
        F.transform(F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*[words[i + k] for k in range(length)])),
    ).otherwise(F.array().cast("array<long>"))


def length_class(shingles: int) -> int:
    """The largest power of two that is no more than ``shingles``."""
    return 1 << (shingles.bit_length() - 1)


def band_values(window: Column, cls: int) -> Column:
    """MinHash bands of a window of shingle hashes, for templates of one length class."""
    return F.array(*[
        F.xxhash64(F.lit(cls), F.lit(band), F.array_min(F.transform(window, lambda h: F.xxhash64(h, F.lit(band)))))
        for band in range(BANDS if cls > 1 else 1)
    ])


def windows_around(hashes: Column, hits: Column, cls: int) -> Column:
    """The windows of one length class that hold a position of ``hits``: their bands, and the stretch to verify a template in.

    Windows are ``2 * cls`` shingles long and begin ``cls + 1`` apart, so that
    every run of ``cls`` lies whole in one.  A template of the class is shorter than a
    window, so it lies in the stretch that goes one window further on both sides.
    """
    if cls == 1:
        return F.transform(hits, lambda p: F.struct(p.alias("start"), F.slice(hashes, p + 1, 1).alias("stretch"), band_values(F.slice(hashes, p + 1, 1), 1).alias("bands")))
    length, step = 2 * cls, cls + 1
    holding = lambda p: F.sequence(F.greatest(F.lit(0), F.floor((p - length) / step) + 1), F.floor(p / step))
    numbers = F.array_distinct(F.flatten(F.transform(hits, holding)))
    return F.transform(F.transform(numbers, lambda n: (n * step).cast("int")), lambda at: let(F.greatest(F.lit(0), at - length), lambda start: F.struct(
        start.alias("start"), F.slice(hashes, start + 1, at - start + 2 * length).alias("stretch"),
        let(F.slice(hashes, at + 1, length), lambda window: band_values(window, cls)).alias("bands"))))


def _slot_table(hashes: list[int]) -> Column:
    """A constant table that tells which slots the hashes fall into."""
    table = bytearray(TABLE_SLOTS)
    for h in hashes:
        for shift in (0, 32):
            table[(h >> shift) % TABLE_SLOTS] = 1
    return F.lit(table)


def _maybe_in(table: Column, h: Column) -> Column:
    """Whether a hash can be one of the table's: never false for those, seldom true for others."""
    at = lambda x: F.substr(table, F.pmod(x, F.lit(TABLE_SLOTS)).cast("int") + 1, F.lit(1)) == F.lit(bytearray([1]))
    return at(h) & at(F.shiftright(h, 32))


def find_licenses(docs: DataFrame, notices: dict[str, str] = LICENSE_NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in documents: the id, ``license``, ``containment`` and ``first_word``, a row per document and notice.

    A notice is reported if at least 80% of its distinct five-word shingles occur
    together, in a stretch of the text not much longer than the notice, or all its words in a row if it has fewer than five.
    The first of the fullest stretches counts;
    ``first_word`` is the place there, from 0, of the notice's first shingle.  Documents without
    a notice, null texts among them, have no row; repeated rows are reported
    each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_base(spark)
    worded = spark.createDataFrame(sorted(notices.items()), "license string, notice string").select("license", word_list(F.col("notice")).alias("words"))
    sizes = {r.license: min(r.size, SHINGLE_WORDS) for r in worded.select("license", F.size("words").alias("size")).collect()}
    if empty := [n for n, size in sizes.items() if not size]:
        raise ValueError(f"notices without words: {empty}")
    lengths = sorted(set(sizes.values()))
    templates = worded.select("license", F.array_distinct(F.coalesce(*[
        F.when(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == n, shingle_hashes(F.col("words"), n)) for n in lengths
    ])).alias("shingles"))
    known = {r.license: r.shingles for r in templates.collect()}
    # The length classes that there are at each shingle length.
    classes = sorted({(sizes[name], length_class(len(s))) for name, s in known.items()})
    pieces = templates.select("license", F.explode(F.concat(*[
        F.when(_in_class(F.size("shingles"), c), _runs(F.col("shingles"), c)).otherwise(F.array().cast("array<long>")) for c in sorted({c for _, c in classes})
    ])).alias("band")).distinct()
    bands = [(r.license, r.band) for r in pieces.collect()]

    # A window can only agree with a template in a shingle of that template, so texts without one are done.
    shingles, retrieved = _slot_table([h for s in known.values() for h in s]), _slot_table([b for _, b in bands])
    # A text is a row for each shingle length at which it has one.
    hashed = let(word_list(F.col(text_col)), lambda words: F.filter(
        F.array(*[F.struct(F.lit(n).alias("length"), shingle_hashes(words, n).alias("hashes")) for n in lengths]),
        lambda text: F.exists(text["hashes"], lambda h: _maybe_in(shingles, h))))
    texts = (
        docs.select(F.col(id_col).alias("id"), F.explode(hashed).alias("text"))
        .select("id", "text.length", "text.hashes", F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    hits = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: _maybe_in(shingles, F.get("hashes", i)))
    placed = texts.withColumn("hits", hits)
    windows = placed.select("id", "row", F.explode(F.flatten(F.array(*[
        F.when(F.col("length") == n, windows_around(F.col("hashes"), F.col("hits"), c)).otherwise(F.array()) for n, c in classes
    ]))).alias("w"))
    near = windows.select("id", "row", "w.start", "w.stretch", F.explode(F.array_distinct(F.filter("w.bands", lambda b: _maybe_in(retrieved, b)))).alias("band"))
    # The template tables are as small as the given notices.
    common = F.array_intersect("shingles", "stretch")
    first_word = F.col("start") + F.array_position("stretch", common[0]).cast("int") - 1
    verified = (
        near.join(F.broadcast(spark.createDataFrame(bands, "license string, band long")), "band")
        .join(F.broadcast(spark.createDataFrame(sorted(known.items()), "license string, shingles array<long>")), "license")
        .select("id", "row", "license", (F.size(common) / F.size("shingles")).alias("containment"), first_word.alias("first_word"))
        .filter(F.col("containment") >= CONTAINMENT)
    )
    best = verified.groupBy("row", "id", "license").agg(F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", "best.containment", (-F.col("best.back")).alias("first_word"))


def _in_class(size: Column, cls: int) -> Column:
    return (size >= cls) & (size < 2 * cls)


def _runs(shingles: Column, cls: int) -> Column:
    """Bands of every run of ``cls`` shingles of a template."""
    starts = F.sequence(F.lit(1), F.size(shingles) - cls + 1)
    return F.flatten(F.transform(starts, lambda i: let(F.slice(shingles, i, cls), lambda run: band_values(run, cls))))
