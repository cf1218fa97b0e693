"""Find licence notices in documents with DataFrame operations only.

Notices are searched in classes of like length. For a class with up to ``n`` shingles per
notice, overlapping windows of ``2 n`` words, one every ``n`` words, hold each notice whole.
A window keeps the shingles that some notice of the class has; its MinHash bands
retrieve the notices that resemble it, and the exact share of a notice's shingles
in the window decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesentry.functions.joins import bounded_broadcast
from tablesentry.llm.common import stored

#: Words per shingle.
SHINGLE = 5
#: Opening or full text of common notices.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("LGPL", "licensed under the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("AGPL", "licensed under the GNU Affero General Public License"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("EPL", "made available under the terms of the Eclipse Public License"),
    ("EPL", "licensed under the Eclipse Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("All rights reserved", "All rights reserved."),
]


def with_shingles(rows: DataFrame, text: Column, shortest: int = SHINGLE) -> DataFrame:
    """One row per five consecutive words (``at``, ``shingle``), in lower case and without punctuation.

    A shorter text is one shingle. The last ones may have as few words as ``shortest``.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    at = F.sequence(F.lit(0), F.greatest(F.size("words") - shortest, F.lit(0)))
    five = lambda i: F.concat_ws(" ", *(F.get("words", i + k) for k in range(SHINGLE)))
    rows = rows.withColumn("words", words)
    found = rows.select(*(c for c in rows.columns if c != "words"), F.posexplode(F.transform(at, five)).alias("at", "shingle"))
    return found.where("shingle <> ''")


def bands_for(similarity: float, missed: float) -> int:
    """Number of one-row MinHash bands that miss a pair of this similarity with at most this chance."""
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def minhash(shingles: Column, bands: int) -> Column:
    """Smallest hash of a set of shingles under each of ``bands`` hash functions."""
    lowest = lambda k: F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(k), s)))
    return F.array(*(lowest(k) for k in range(bands)))


def license_matches(
    docs: DataFrame,
    notices: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    containment: float = 0.8,
    missed: float = 1e-4,
) -> DataFrame:
    """``(id, license, containment, at_word)`` for each licence whose notice a document holds.

    ``notices`` has ``(license, text)``; a text of under five words is one shingle of its own
    length, and one without words matches nothing. ``containment`` is the share of a notice's shingles found together, at least
    the wanted one; ``at_word`` is where they start. A window holds at most ``2 n`` shingles and a
    notice of the class has over ``n / 2``, which bounds their similarity from below; the
    number of bands follows from that bound and from ``missed``, the chance to overlook a match.
    Null and empty texts match nothing; repeated rows each get their matches.
    """
    told = notices.select("license", F.xxhash64("license", "text").alias("notice"), F.coalesce("text", F.lit("")).alias("text"))
    told = with_shingles(told.distinct(), F.col("text")).groupBy("license", "notice").agg(F.collect_set("shingle").alias("wanted"))
    told = told.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))
    known = stored(told.select("span", F.explode("wanted").alias("shingle")).distinct())

    bands = bands_for(containment / 2 / (2 + containment / 2), missed)
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = F.size(F.split("shingle", " "))
    short = sorted(r.n for r in known.select(words.alias("n")).distinct().where(F.col("n") < SHINGLE).collect())
    pieces = with_shingles(rows.where(F.length("text") > 0), F.col("text"), min(short, default=SHINGLE)).drop("text")
    if short:
        starts = (F.substring_index("shingle", " ", n) for n in short)
        pieces = pieces.withColumn("shingle", F.explode(F.array("shingle", *starts)))
    hits = pieces.join(bounded_broadcast(known, known.count()), "shingle")
    windows = hits.withColumn("window", F.explode(F.array(F.expr("at div span"), F.expr("at div span - 1"))))
    windows = windows.groupBy("row", "span", "window").agg(
        F.first("id").alias("id"), F.collect_set("shingle").alias("found"), F.min("at").alias("at")
    )
    by_band = lambda df, shingles: df.select("*", F.posexplode(minhash(F.col(shingles), bands)).alias("band", "low"))
    near = by_band(windows, "found").join(by_band(told, "wanted"), ["span", "band", "low"])
    share = F.size(F.array_intersect("found", "wanted")) / F.size("wanted")
    good = near.withColumn("share", share).where(F.col("share") >= containment)
    best = good.groupBy("row", "license").agg(F.first("id").alias("id"), F.max("share").alias("containment"), F.min("at").alias("at_word"))
    return best.select("id", "license", "containment", "at_word")
