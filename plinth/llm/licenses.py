"""License detection for a tree of files.

Texts are compared with known wording as TF-IDF vectors over words; the cosine tells how
close they are. Single lines are compared with short notices, passages of any line breaks
with the standard file headers, and whole licence files with the texts of the licences.
SPDX tags are read as they stand.
A file without a notice of its own takes the licence declared by the licence file in the
nearest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection
from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.exprs import words
from plinth.llm.quality import STOP_WORDS
from plinth.llm.shared import small_side, stored

# Customary wording of notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
]
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of "
       "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
       "or (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
       "permitted provided that the following conditions are met: 1. Redistributions of source code "
       "must retain the above copyright notice, this list of conditions and the following "
       "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
       "this list of conditions and the following disclaimer in the documentation and/or other "
       "materials provided with the distribution.")
# Standard file headers; those of one group have about the same length.
HEADERS = [
    [("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                    "use this file except in compliance with the License.")],
    [(f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International Public License")
     for code, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-NC", "Attribution-NonCommercial")]],
    [("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                 "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain "
                 "one at")],
    [("GPL-2.0", GNU.format("General Public License", 2)),
     ("GPL-3.0", GNU.format("General Public License", 3)),
     ("LGPL-2.1", GNU.format("Lesser General Public License", 2.1)),
     ("LGPL-3.0", GNU.format("Lesser General Public License", 3)),
     ("AGPL-3.0", GNU.format("Affero General Public License", 3))],
    [("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
             "or without fee is hereby granted, provided that the above copyright notice and this "
             "permission notice appear in all copies.")],
    [("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the "
             "Software without restriction, including without limitation the rights to use, copy, "
             "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")],
    [("BSD-2-Clause", BSD)],
    [("BSD-3-Clause", BSD + " 3. Neither the name of the copyright holder nor the names of its "
                      "contributors may be used to endorse or promote products derived from this "
                      "software without specific prior written permission.")],
]
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[\w.+-]+)*)"
# Words that most texts have; they tell a notice from other lines only as a last resort.
COMMON = {*STOP_WORDS, *"a an any except file free from into may not this under use work you".split()}
COMMON.discard("mit")  # German for "with", but also a licence
LICENSE_FILES = r"(?i)^(license|licence|copying|unlicense)([.-].*)?$"
MIN_COSINE = 0.75
TERM_EDGE = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def license_texts() -> list[tuple[str, str]]:
    """The full texts of licences, by SPDX identifier."""
    folder = package_files("plinth.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}
    # The Affero licence has the text of the GPL under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)(GNU) (General Public)", r"\1 Affero \2", texts["GPL-3.0"])
    return sorted(texts.items())


def terms(text: str) -> Counter:
    stripped = (re.sub(r"^[\W_]+|[\W_]+$", "", w) for w in text.lower().split())
    return Counter(w for w in stripped if w)


class Templates:
    """The notices as unit vectors, and words of which every close line has one."""

    def __init__(self, notices: list[tuple[str, str]], min_cosine: float,
                 left_out: Collection[str] = ()):
        counts = [Counter({t: n for t, n in terms(text).items() if t not in left_out})
                  for _, text in notices]
        self.length = max(c.total() for c in counts)
        # Any text this close to a notice has at least so many of the notices' words.
        self.least_words = len(notices[0][1])
        seen_in = Counter(t for c in counts for t in c)
        self.idf = {t: 1 + math.log(len(notices) / n) for t, n in seen_in.items()}
        self.unseen_idf = 1 + math.log(len(notices))
        self.rows, self.anchors = [], set()
        for i, ((name, _), count) in enumerate(zip(notices, counts, strict=True)):
            weights = {t: n * self.idf[t] for t, n in count.items()}
            norm = math.sqrt(sum(w * w for w in weights.values()))
            self.rows += [(t, i, name, w / norm) for t, w in weights.items()]
            squares = sorted(((w / norm) ** 2 for w in weights.values()), reverse=True)
            enough = next(k for k in range(len(squares) + 1)
                          if sum(squares[:k]) >= 0.999 * min_cosine ** 2)
            self.least_words = min(self.least_words, enough)
            # A line without the notice's anchors has at most the cosine of the other words.
            rest = 1.0
            for t in sorted(weights, key=lambda t: (t in COMMON, -weights[t], -len(t), t)):
                if rest < 0.999 * min_cosine ** 2:
                    break
                self.anchors.add(t)
                rest -= (weights[t] / norm) ** 2


def line_terms(line: Column) -> Column:
    return F.array_remove(F.transform(words(line), lambda w: F.regexp_replace(
        w, TERM_EDGE, "")), "")


def find_notices(files: DataFrame, templates: Templates, min_cosine: float) -> DataFrame:
    """Rows (path, license, score, line, size): the lines that are close to a notice."""
    anchors = sorted(templates.anchors)
    near = r"(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, anchors)) + r")(?![\p{L}\p{N}])"
    lines = files.select("path", F.lower("text").alias("text")).where(F.rlike("text", F.lit(near)))
    lines = lines.select("path", F.posexplode(F.split("text", r"\n")).alias("line", "text")).where(
        F.rlike("text", F.lit(near)))
    lines = lines.select("path", "line", line_terms(F.col("text")).alias("terms")).where(
        F.arrays_overlap("terms", F.array(*map(F.lit, anchors))))
    return closest(lines.withColumn("size", F.lit(0)), templates, min_cosine)


def content_terms(text: Column) -> Column:
    return F.filter(line_terms(F.lower(text)), lambda t: ~t.isin(*sorted(COMMON)))


def knows(terms: Column, templates: Templates) -> Column:
    """Whether there are enough words of the templates to be close to one."""
    known = F.array(*map(F.lit, sorted(templates.idf)))
    return F.size(F.array_intersect(terms, known)) >= templates.least_words


def find_headers(files: DataFrame, min_cosine: float) -> DataFrame:
    """As ``find_notices``, for standard headers, however their lines are broken."""
    found = []
    named = files.where(F.rlike("text", F.lit(r"(?i)licen[sc]e|permission|redistribution"))).select(
        "path", content_terms(F.col("text")).alias("all"))
    groups = [Templates(g, min_cosine, COMMON) for g in HEADERS]
    near = stored(named.where(reduce(Column.__or__, [knows(F.col("all"), g) for g in groups])),
                  "near-headers")
    for group in groups:
        last = F.greatest(F.size("all") - group.length, F.lit(0))
        starts = F.array_distinct(F.concat(
            F.sequence(F.lit(0), last, F.lit(max(1, group.length // 8))), F.array(last)))
        found.append(near.where(knows(F.col("all"), group)).select(
            "path", "all", F.explode(starts).alias("line")).select(
            "path", "line", F.slice("all", F.col("line") + 1, group.length).alias("terms"),
            F.lit(group.length).alias("size")).where(knows(F.col("terms"), group)))
    every = Templates([h for g in HEADERS for h in g], min_cosine, COMMON)
    return closest(reduce(DataFrame.union, found), every, min_cosine)


def find_texts(files: DataFrame, min_cosine: float) -> DataFrame:
    """As ``find_notices``, for licence files that hold the text of a licence."""
    templates = Templates(license_texts(), min_cosine, COMMON)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    whole = files.where(name.rlike(LICENSE_FILES)).select(
        "path", F.xxhash64("text").alias("line"), content_terms(F.col("text")).alias("terms"),
        F.lit(1 << 20).alias("size"))
    return closest(whole.where(knows(F.col("terms"), templates)), templates, min_cosine)


def find_tags(files: DataFrame) -> DataFrame:
    """As ``find_notices``, for SPDX tags."""
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(-only|-or-later|\+)(?=\s|$)", "")
    return files.where(F.contains("text", F.lit("SPDX-License-Identifier:"))).select(
        "path", tag.alias("license"), F.lit(1.0).alias("score"), F.lit(0).cast("long").alias("line"),
        F.lit(1 << 19).alias("size")).where("license <> ''")


def closest(lines: DataFrame, templates: Templates, min_cosine: float) -> DataFrame:
    """Compare (path, line, size, terms) with the templates."""
    lines = lines.withColumn("line", F.col("line").cast("long"))
    spark = lines.sparkSession
    idf = F.broadcast(spark.createDataFrame(list(templates.idf.items()), "term string, idf double"))
    vectors = F.broadcast(spark.createDataFrame(
        templates.rows, "term string, notice int, license string, weight double"))
    weighted = stored(lines.select("path", "line", "size", F.explode("terms").alias("term")).groupBy(
        "path", "line", "size", "term").count().join(idf, "term", "left").select(
        "path", "line", "size", "term",
        (F.col("count") * F.coalesce("idf", F.lit(templates.unseen_idf))).alias("w")), "notices")
    norms = weighted.groupBy("path", "line", "size").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    dots = weighted.join(vectors, "term").groupBy("path", "line", "size", "notice", "license").agg(
        F.sum(F.col("w") * F.col("weight")).alias("dot"))
    scored = dots.join(norms, ["path", "line", "size"]).withColumn(
        "score", F.round(F.col("dot") / F.col("norm"), 9)).where(F.col("score") >= min_cosine)
    return scored.select("path", "license", "score", "line", "size")


def find_licenses(files: DataFrame, notices: list[tuple[str, str]] | None,
                  min_cosine: float) -> DataFrame:
    """Rows (path, license, score): what the longest close wording in each file declares."""
    found = find_notices(files, Templates(notices or NOTICES, min_cosine), min_cosine)
    if notices is None:
        found = found.union(find_headers(files, min_cosine)).union(
            find_texts(files, min_cosine)).union(find_tags(files))
    best = F.max(F.struct("size", "score", (-F.col("line")).alias("up"), "license")).alias("b")
    return found.groupBy("path").agg(best).select("path", "b.license", "b.score")


def directory(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), r"/$", "")


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``files`` with ``license``, ``license_score`` and ``license_from``.

    ``files`` has the columns path and text. ``license_from`` is the directory from which a
    licence is inherited, or null if the file has its own notice. Licence texts and tags count
    before headers, and these before one-line notices; of equally close ones the first in the
    file counts. Given ``notices`` replace all known wording. Files of one path share the notices of all their texts.
    A file without a path has no licence; a null text has no notice.
    """
    found = small_side(find_licenses(files.where("path is not null").select("path", "text"),
                                     notices, min_cosine), "licenses")
    folders = files.where("path is not null").select(
        directory(F.col("path")).alias("dir")).distinct()
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    declared = small_side(found.where(name.rlike(LICENSE_FILES)).groupBy(
        directory(F.col("path")).alias("above")).agg(
        F.max(F.struct("score", "license")).alias("d")), "declared")
    parts = F.split("dir", "/")
    ancestors = folders.select("dir", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above")).distinct()
    nearest = small_side(ancestors.join(declared, "above").groupBy("dir").agg(
        F.max_by(F.struct("above", "d"), F.length("above")).alias("n")), "inherited")
    kept = [c for c in files.columns if c not in ("license", "license_score", "license_from")]
    own = found.select(F.col("path").alias("_p"), F.struct("license", "score").alias("_own"))
    out = files.withColumn("_dir", directory(F.col("path"))).join(
        own, F.col("path") == F.col("_p"), "left").join(
        nearest.select(F.col("dir").alias("_dir"), F.col("n").alias("_n")), "_dir", "left")
    return out.select(
        *kept, F.coalesce("_own.license", "_n.d.license").alias("license"),
        F.coalesce("_own.score", "_n.d.score").alias("license_score"),
        F.when(F.col("_own").isNull(), F.col("_n.above")).alias("license_from"))
