"""Near duplicates, fingerprints, licenses, quality rules and classifier on small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tickflow.llm import fingerprints, licenses
from tickflow.llm.grouping import connected_groups
from tickflow.llm.near_duplicates import (
    SLOTS,
    band_shape,
    drop_near_duplicates,
    near_duplicate_groups,
    rows_with_ids,
    sift_crowd,
    super_minhash,
)
from tickflow.llm.quality_classifier import corpus_quality_scores, score_documents
from tickflow.llm.quality_rules import RuleLimits, count_text, judge_documents, keep_good_documents
from tickflow.session import materialize_buckets, release

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


def shingle_sets(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def slow_groups(sets, percent):
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


@pytest.fixture(scope="module")
def copies():
    """Made-up documents: exact copies, a chain of edits, a crowd around one text, odd ones."""
    base, rows = prose(1, 120).split(), []
    for i in range(8):  # each differs from the next by a few words, the ends by many
        words = base.copy()
        words[i * 14 : i * 14 + 3] = ["x", "y", f"z{i}"]
        base = words
        rows.append(" ".join(words))
    crowd = prose(2, 200).split()
    for i in range(60):
        words = crowd.copy()
        words[random.Random(i).randrange(200)] = f"edit{i}"
        rows.append(" ".join(words))
    rows += [prose(3, 90)] * 5 + [None, "", " \n ", "two words", "two words", "Two  WORDS", prose(4, 20000)]
    rows += [prose(100 + i, 60) for i in range(40)]
    order = random.Random(7).sample(range(len(rows)), len(rows))
    return list(zip(order, rows))


def test_groups_equal_a_comparison_of_all_pairs(spark, copies):
    docs = spark.createDataFrame([(d, t, 1) for d, t in copies], "doc_id long, text string, a int")
    sets = shingle_sets(copies, 4)
    want = slow_groups(sets, 80)
    found = near_duplicate_groups(docs, words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    left = drop_near_duplicates(docs, words=4)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(want.values())


def test_crowd_with_members_too_far_to_link(spark):
    """Made-up variants of one text with up to 14 edits, some of them shared by a few variants."""
    base, rows = prose(5, 150).split(), []
    for i in range(120):
        pick, words = random.Random(i), base.copy()
        for _ in range(i % 15):
            at = pick.randrange(150)
            words[at] = f"edit{at}-{pick.randrange(3)}"
        rows.append((i, " ".join(words)))
    far = random.Random(99).sample(range(150), 12)
    for i in range(6):  # close to each other, far from the rest
        words = base.copy()
        for at in far:
            words[at] = "other"
        words[i] = f"own{i}"
        rows.append((200 + i, " ".join(words)))
    want = slow_groups(shingle_sets(rows, 4), 80)
    assert len(set(want.values())) > 10
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and all(r.kept for r in found)
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_document_that_landed_twice_is_kept_once(spark):
    one, other, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(7, one), (7, one), (3, other), (None, other), (None, third), (None, third), (9, one), (5, None), (8, third[:200])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(7, one), (3, other), (None, third), (5, None), (8, third[:200])], key=str)


def test_pairs_are_found_at_any_wanted_similarity(spark):
    rows = []
    for i in range(60):  # made-up pairs with 68 of 128 shingles in common, 53 %
        shared = prose(i, 72)
        rows += [(2 * i, f"{shared} {prose(1000 + i, 30)}"), (2 * i + 1, f"{shared} {prose(2000 + i, 30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs, percent=50).collect()} == {i: i // 2 * 2 for i in range(120)}
    assert band_shape(80) == (48, 7)
    with pytest.raises(ValueError):
        band_shape(1)


def test_equal_slots_estimate_similarity():
    import numpy as np

    random_ids = np.random.default_rng(0).integers(0, 2**63, 1500).astype(np.uint64)
    sets = [random_ids[:1000], random_ids[250:1250], random_ids[:1]]
    owner = np.repeat([0, 1, 2], [len(s) for s in sets])
    signature = super_minhash(np.concatenate(sets), owner, 3)
    assert signature.shape == (3, SLOTS)
    assert abs((signature[0] == signature[1]).mean() - 750 / 1250) < 0.1


def test_long_chains_and_stars_are_one_group(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(1001, 1200)] + [(2001, 2000)]
    random.Random(1).shuffle(links)
    found = connected_groups(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.member: r.group_id for r in found} == {
        **{i: 0 for i in range(201)}, **{i: 1000 for i in range(1000, 1200)}, 2000: 2000, 2001: 2000
    }


def test_sketches_follow_the_real_sets(spark):
    one, other = prose(1, 3000), prose(1, 3000)[:9000] + prose(2, 1500)
    rows = [(1, one, other), (2, one, one), (3, None, ""), (4, "a", None), (5, "a b", "A  b ")]
    found = spark.createDataFrame(rows, "id int, a string, b string").select(
        "id", fingerprints.sketch("a").alias("a"), fingerprints.sketch("b").alias("b")
    ).select(
        "id", "a", fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"),
    ).orderBy("id").collect()
    a, b = shingle_sets([(0, one), (1, other)], 5).values()
    assert abs(found[0].near - len(a & b) / len(a | b)) < 0.15
    assert abs(found[0].inside - len(a & b) / len(a)) < 0.25
    assert abs(found[0].n - len(a)) < 0.3 * len(a)
    assert [r.near for r in found[1:]] == [1.0, 1.0, 0.0, 1.0]


def test_sketches_of_parts_merge_into_that_of_the_whole(spark):
    words = prose(5, 900).split()
    parts = [(1, " ".join(words[i : i + 304])) for i in range(0, 900, 300)]
    parts = spark.createDataFrame(parts, "id int, text string").select("id", fingerprints.sketch("text").alias("sketch"))
    whole = spark.createDataFrame([(" ".join(words),)], "text string").select(fingerprints.sketch("text")).first()[0]
    assert fingerprints.merge_sketches(parts, "id").first().sketch == whole


def test_each_document_meets_the_next(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    following = dict(zip(sorted(docs), [*sorted(docs)[1:], min(docs)]))
    for r in fingerprints.corpus_fingerprints(spark, sf0001).collect():
        text, after = docs[r.doc_id], docs[following[r.doc_id]]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and (text != after or r.near_next == 1)


def test_license_statements_are_found_wherever_they_stand(spark):
    gpl = licenses.LICENSE_STATEMENTS["GPL-3.0"]
    rows = [(i, f"{prose(i, i)}\n{gpl}\n{prose(i + 50, 40 - i)}", ["GPL-3.0"]) for i in range(40)]
    rows += [
        (50, gpl.replace("the GNU", "some GNU"), []), (51, None, []), (52, "", []), (53, prose(3, 500), []),
        (54, "released under the mit license. " * 3 + gpl, ["GPL-3.0", "MIT"]), (55, "the MIT License", []),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    templates = spark.createDataFrame(list(licenses.LICENSE_STATEMENTS.items()), "license string, text string")
    found = {}
    for r in licenses.find_licenses(docs, templates).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {d: sorted(found.get(d, [])) for d, _, _ in rows} == {d: want for d, _, want in rows}


def test_short_statements_file_notices_and_full_license_texts_are_found(spark):
    full = {name: text for name, text in licenses.license_templates() if len(text) > 600}
    apache = """# Licensed to the Example Foundation under the Apache License, Version 2.0 (the "License");
        # you may not use this file except in compliance with the License. You may obtain a copy of
        # the License at
        #     http://www.apache.org/licenses/LICENSE-2.0"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
        * it under the terms of the GNU General Public License as published by
        * the Free Software Foundation, either version {} of the License, or
        * (at your option) any later version."""
    rows = [  # made-up documents around real license wordings
        ("Copyright 2020 Example. All Rights Reserved", ["All-Rights-Reserved"]), ("All rights reserved.", ["All-Rights-Reserved"]),
        ("all rights are reserved", []), (apache, ["Apache-2.0"]),
        ('Licensed under the Apache License, Version 2.0 (the "License")', ["Apache-2.0"]),
        (gpl.format(2), ["GPL-2.0"]), (gpl.format(3), ["GPL-3.0"]), ("// SPDX-License-Identifier: MIT", ["MIT"]),
        *((full[name], [name]) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-3.0", "LGPL-2.1")),
    ]
    docs = [(i, f"{prose(i, 30 * i)}\n{text}\n{prose(i + 50, 40)}") for i, (text, _) in enumerate(rows)]
    templates = spark.createDataFrame(licenses.license_templates(), "license string, text string")
    found = {i: [] for i, _ in docs}
    for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect():
        found[r.doc_id].append(r.license)
    assert {i: sorted(names) for i, names in found.items()} == {i: want for i, (_, want) in enumerate(rows)}


def slow_counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), again, len(repeated))


@pytest.mark.parametrize("text", ["", " \n\n", "a b c a b c a", "x\ny\nx\n x\n", "é ü # <b>|", "one two\x0b three\x1cfour"])
def test_rule_counts(text):
    assert count_text(text) == slow_counts(text)


def test_a_host_full_of_junk_takes_its_other_pages_along(spark):
    good = [(i, prose(i, 80), f"host{i % 5}") for i in range(100)]
    junk = [(1000 + i, "buy now " * 60, "spam") for i in range(95)] + [(2000 + i, prose(i, 80), "spam") for i in range(5)]
    odd = [(3000, None, None), (3001, "", "host1"), (3002, prose(9, 80), None)]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string, source string")
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {r[0] for r in good} | {3002}
    left = keep_good_documents(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept
    assert judge_documents(docs.limit(0)).count() == 0
    lenient = judge_documents(docs, RuleLimits(max_host_failure_rate=1.0))
    assert lenient.where("kept").count() == len(kept) + 5


def test_classifier_tells_held_out_documents_apart(spark):
    def text(i):
        return prose(i, 60) if i % 3 else " ".join(f"{w}###" for w in prose(i, 60).split())

    rows = [(i, text(i), "en", f"host{i % 7}", 300, "x") for i in range(600)] + [(600, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.quality_score for r in score_documents(docs, labels).collect()}
    right = sum((found[i] > 0.5) == (i % 3 > 0) for i in range(300, 600))
    assert len(found) == 601 and right >= 295 and 0 <= found[600] <= 1
    assert {r.quality_score for r in score_documents(docs, labels.limit(0)).collect()} == {None}


def test_documents_of_probably_low_quality_are_dropped(spark, tmp_path):
    """Made-up texts: clean ones, junk, and a doubtful kind of which three in ten are labelled good."""
    marks = ["", "###", "@@"]
    rows = [(i, " ".join(w + marks[i % 3] for w in prose(i, 60).split()), "en", f"host{i % 3}", 300) for i in range(900)]
    labels = [(i, int(i % 3 == 0 or (i % 3 == 2 and i // 3 * 7 % 10 < 3))) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in corpus_quality_scores(spark, str(tmp_path)).collect()}
    doubtful = [found[i].quality_score for i in range(602, 900, 3)]
    assert 0.25 < sum(doubtful) / len(doubtful) < 0.5
    assert [sum(found[i].kept for i in range(600 + kind, 900, 3)) for kind in range(3)] == [100, 0, 0]


def test_crowded_documents_are_joined_once_each(spark):
    """Not once per bucket: a large group of near copies shares many buckets."""
    members = spark.createDataFrame([(d, b, d) for d in (1, 2) for b in range(20)], "doc_id long, bucket long, group_id long")
    sets = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3, 4])], "doc_id long, set array<long>")
    able, _, (_, facts) = sift_crowd(members, sets, 80)
    assert facts.count() == 2
    assert able._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert facts.select(F.size("buckets")).distinct().collect() == [(20,)]


@pytest.fixture
def small_broadcasts(spark):
    """Lists of a few thousand numbers are too large to send to each task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "24k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_stay_where_they_are_when_copies_are_dropped(spark, small_broadcasts):
    text = F.concat_ws(" ", *[F.hash("doc_id", F.lit(i)) for i in range(12)])
    docs = spark.range(8000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    left = drop_near_duplicates(docs.union(docs.where("doc_id < 10")))
    assert "Exchange hashpartitioning" not in planned(left)
    assert left.count() == left.distinct().count() == 8000


def test_rows_are_found_by_any_whole_number(spark):
    numbers = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**33, 2**33 + 5, 2**63 - 1]
    rows = spark.createDataFrame([(n, "x") for n in numbers] * 2, "doc_id long, text string")
    for wanted in (numbers[::2], numbers[1::2], []):
        ids = spark.createDataFrame([(n,) for n in wanted] * 3, "id long")
        found = [r.doc_id for r in rows_with_ids(rows, "doc_id", ids).collect()]
        assert sorted(found) == sorted([n for n in wanted if n is not None] * 2)


def test_joins_leave_stored_buckets_in_place(spark, small_broadcasts):
    tables = spark.catalog.listTables()
    rows = spark.range(20000).withColumn("other", F.col("id") * 2)
    plain, dealt = materialize_buckets(rows, "numbers", "id")
    assert spark.catalog.listTables() == tables
    joined = rows.select("id").join(dealt, "id")
    assert planned(joined).count("Exchange") == 1
    assert joined.count() == plain.count() == 20000
    assert joined.where("other != 2 * id").isEmpty()
    release(plain)
