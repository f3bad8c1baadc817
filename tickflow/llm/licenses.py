"""Finding license statements in texts, by built-in column functions only.

MinHash bands over overlapping windows of a text retrieve the license
templates that a window may hold; the shingles of both then decide exactly.
"""

from __future__ import annotations

import string
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shingles import bound, runs, shingle_set, word_hashes, words
from tickflow.session import materialize
from tickflow.sources.files import read_landed

SHINGLE_WORDS = 5
MIN_CONTAINED_PERCENT = 80
# A template of more than half its window step, with 80 % of its shingles in the window, has a
# similarity to it of at least 0.19; 48 bands of one row miss that with a chance of 0.00004.
BANDS = 48
# Quotes, brackets and the comment signs of source files do not change what a notice says.
PUNCTUATION = string.punctuation + "\u201c\u201d\u2018\u2019\u00ab\u00bb\u2013\u2014\u00a9"

# Statements that place a text under a license.
LICENSE_STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

FREE_SOFTWARE = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)

# Other wordings, and the notices that licenses ask for at the head of a file.
FILE_NOTICES = [
    ("AGPL-3.0", FREE_SOFTWARE.format("program", "Affero General Public License", "3")),
    ("All-Rights-Reserved", "All rights reserved."),
    (
        "Apache-2.0",
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", FREE_SOFTWARE.format("program", "General Public License", "2")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", FREE_SOFTWARE.format("program", "General Public License", "3")),
    ("LGPL-2.1", FREE_SOFTWARE.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", FREE_SOFTWARE.format("library", "Lesser General Public License", "3")),
    ("MIT", "Licensed under the MIT License."),
]


def license_templates() -> list[tuple[str, str]]:
    """(license, text) of all known statements, file notices, SPDX tags and full license texts."""
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir()]
    known = [*LICENSE_STATEMENTS.items(), *FILE_NOTICES, *sorted(full)]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known})]
    return known + tags


def plain(text: str) -> Column:
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION))


def band_minima(of: str) -> Column:
    """The least hash of a window's shingles under each band's hash function."""

    def minimum(band: int) -> Column:
        return F.array_min(F.transform(of, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*map(minimum, range(BANDS)))


def band_anchors(of: str) -> Column:
    """The shingles that have the least hashes of `band_minima`."""

    def least(band: int) -> Column:
        return F.array_min(F.transform(of, lambda h: F.struct(F.xxhash64(h, F.lit(band)).alias("hash"), h.alias("h"))))["h"]

    return F.array_distinct(F.array(*map(least, range(BANDS))))


def template_bands(templates: DataFrame) -> DataFrame:
    """(license, template, words, step, minima, anchors, marks) per row of `templates` (license, text).

    `words` is the length of the template's shingles: SHINGLE_WORDS, or all its
    words if it has fewer. `step` is the number of shingles rounded up to a power
    of two. `marks` holds, for each other license with a similar template, the
    shingles that tell this one from it.
    """
    length = F.least(F.size(words(plain("text"))), F.lit(SHINGLE_WORDS))
    sets = templates.select(
        "license", length.alias("words"), shingle_set(plain("text"), SHINGLE_WORDS).alias("template")
    ).where("words > 0").withColumn("id", F.xxhash64("license", "template")).dropDuplicates(["id"])
    sets = materialize(sets, "license-shingles")
    other = sets.select(F.col("license").alias("other_license"), F.col("template").alias("other"))
    similar = 2 * F.size(F.array_intersect("template", "other")) >= F.size("template")
    marks = (
        sets.join(other, (F.col("license") != F.col("other_license")) & similar)
        .groupBy("id").agg(F.collect_list(F.array_except("template", "other")).alias("marks"))
    )
    step = F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int")
    return sets.join(marks, "id", "left").select(
        "license", "template", "words", step.alias("step"), band_minima("template").alias("minima"),
        band_anchors("template").alias("anchors"),
        F.coalesce("marks", F.array().cast("array<array<bigint>>")).alias("marks"),
    )


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, license, contained) for each license of which `docs` (doc_id, text) hold a statement.

    `contained` is the largest share of a template's word shingles found in one
    window, at least 0.8. Where licenses have similar templates, such as two
    versions of one, a window must also hold half of what tells them apart.
    `templates` is a reference table of (license, text) that fits in memory; a
    license can have several rows. Whole texts are searched, without regard to
    case and punctuation; null and empty ones hold nothing.
    Repeated rows of a doc_id count as one document; other columns are ignored.

    A band can only match where the template's own least shingle occurs. Texts and
    windows without any of those shingles are left out before hashing, which
    changes no result.
    """
    known = materialize(template_bands(templates), "license-templates")
    anchors = F.array_distinct(F.flatten(F.collect_list("anchors"))).alias("anchors")
    searches: dict[int, list] = {}
    for row in known.groupBy("words", "step").agg(anchors).orderBy("words", "step").collect():
        searches.setdefault(row.words, []).append(row)

    def numbers(values) -> Column:
        return F.array(*map(F.lit, values)).cast("array<bigint>")

    def search(length: int) -> Column:
        """The text's shingles of `length` words, with the window steps to search them by."""
        steps = F.array(*[
            F.struct(F.lit(row.step).alias("step"), numbers(row.anchors).alias("anchors")) for row in searches[length]
        ])
        wanted = numbers(sorted({shingle for row in searches[length] for shingle in row.anchors}))
        return F.struct(
            F.lit(length).alias("words"), runs("hashes", length).alias("hashes"), steps.alias("steps"), wanted.alias("wanted")
        )

    hashed = docs.select("doc_id", F.explode(F.array(word_hashes(plain("text")))).alias("hashes"))
    possible = (
        hashed.select("doc_id", F.explode(F.array(*map(search, searches))).alias("of"))
        .where(F.arrays_overlap("of.hashes", "of.wanted"))
        .select("doc_id", "of.words", "of.hashes", F.explode("of.steps").alias("by"))
        .where(F.arrays_overlap("hashes", "by.anchors"))
    )
    windows = (
        possible.select(
            "doc_id", "words", "by.step",
            F.explode(bound(F.col("hashes"), lambda hashes: F.filter(
                F.transform(
                    F.sequence(F.lit(0), F.size(hashes) - 1, F.col("by.step")),
                    lambda start: F.slice(hashes, start + 1, 2 * F.col("by.step")),
                ),
                lambda window: F.arrays_overlap(window, F.col("by.anchors")),
            ))).alias("window"),
        )
        .select("doc_id", "words", "step", "window", F.explode(F.array(band_minima("window"))).alias("window_minima"))
    )
    same_band = F.exists(F.zip_with("window_minima", "minima", lambda a, b: a == b), lambda same: same)
    common = F.size(F.array_intersect("window", "template"))
    told_apart = F.forall("marks", lambda m: 2 * F.size(F.array_intersect(m, F.col("window"))) >= F.size(m))
    return (
        windows.join(known.drop("anchors"), ["words", "step"]).where(same_band)
        .select("doc_id", "license", common.alias("common"), F.size("template").alias("size"), told_apart.alias("told_apart"))
        .where(f"100 * common >= {MIN_CONTAINED_PERCENT} * size AND told_apart")
        .groupBy("doc_id", "license").agg(F.max(F.col("common") / F.col("size")).alias("contained"))
    )


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements in `documents`."""
    templates = spark.createDataFrame(license_templates(), "license string, text string")
    return find_licenses(read_landed(spark, data_dir, "documents"), templates)
