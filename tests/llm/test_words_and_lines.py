"""Spelling variants, repeated lines and filter orders against plain versions, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tickflow.llm import filter_audit
from tickflow.llm.filter_audit import audit_filters, corpus_filter_audit
from tickflow.llm.line_dedup import corpus_line_dedup, drop_repeated_lines, keep_bitmaps
from tickflow.llm.spelling_variants import count_words, near_words, spelling_variants

DOCS = "doc_id long, text string, source string"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = (a[start:], b[start:])
    return rest[0][len(a) >= len(b) :] == rest[1][len(b) >= len(a) :]


def plain_variants(counts):
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    """Made-up words over few letters, so that many are near each other, chains of forms among them."""
    pick = random.Random(5)
    words = {"".join(pick.choices("abcdé÷", k=pick.randrange(1, 8))): pick.choice([3, 4, 6, 12, 12, 50, 400]) for _ in range(700)}
    words |= {"x" * 30_000: 9, "x" * 30_001: 3, "x" * 15_000 + "y" + "x" * 15_000: 4}
    vocabulary = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long")
    found = spelling_variants(vocabulary)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(words)
    assert {tuple(r) for r in found.collect()} == want
    assert any(root not in (form, word) for word, form, root, *_ in want), "no chain of forms to follow"
    assert spelling_variants(vocabulary.limit(0)).count() == 0


def test_lists_of_edits_are_never_broadcast(spark):
    """However small the vocabulary is, its edits may not fit in the memory of one process."""
    vocabulary = spark.createDataFrame([("house", 9), ("houses", 3)], "word string, n long")
    plan = near_words(vocabulary, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello hello HELLO, wörld WÖRLD Übung", None, "", "123 hello_world " * 3, "word1word " * 40_000]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n int")
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    found = {r.word: r.n for r in count_words(docs, min_chars=4).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 4 and n >= 3}


def plain_line_dedup(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def shared_lines():
    """Made-up documents that share lines; one line is in nearly all of them."""
    pick = random.Random(3)
    pool = [f"line {i} " + "é" * pick.randrange(5, 30) for i in range(60)]
    rows = []
    for doc_id in range(-3, 300):
        lines = pick.choices(pool, k=pick.randrange(0, 5)) + ["A line that nearly all documents hold\t"] * pick.randrange(0, 3)
        lines += [f"only here {doc_id} {'x' * 20}"] * 2 + ["", "short"]
        pick.shuffle(lines)
        rows.append((doc_id, "\n".join(x.upper() if pick.random() < 0.1 else f" {x}" for x in lines)))
    return rows + [(1000, None), (1001, ""), (1002, "\n"), (1003, "a line without an end  " * 20_000)]


def test_line_dedup_equals_a_plain_version(spark, shared_lines, tmp_path):
    docs = spark.createDataFrame([(d, t, "s") for d, t in shared_lines], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_line_dedup(shared_lines)
    found = corpus_line_dedup(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert {tuple(r) for r in found.collect()} == {(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in want}
    assert sum(r[2] for r in want) > 300


def test_line_dedup_of_odd_rows(spark):
    line = "this line is in many documents"
    rows = [(5, line, 1, b"x"), (5, line, 1, b"x"), (3, f"{line}\nmore", 2, None), (None, line, 3, None), (None, f"a\n{line}", 3, None), (4, None, 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int, keep binary")
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(5, line, 1, b"x"), (5, line, 1, b"x"), (3, "more", 2, None), (None, "", 3, None), (None, "a", 3, None), (4, None, 4, None)], key=repr
    )
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert keep_bitmaps(docs.where("doc_id = 5")).count() == 0  # repeated rows are one document


def plain_audit(rows, labels):
    """Every order applied filter by filter to every document."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def fails(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return "".join(
            name
            for name, failed in (
                ("A", len(words) < 50),
                ("B", 100 * len(set(words)) < 65 * len(words)),
                ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)),
                ("D", re.search(r"[#$%&*|]", text)),
                ("E", doc_id > first[text]),
            )
            if failed
        )

    parts = defaultdict(list)
    for doc_id, text, source in rows:
        parts[source or ""].append((fails(doc_id, text), *labels.get(doc_id, (0, 0))))
    out, shapley = [], Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                shapley[part, name] += len(gone)
                counts = (len(left), len(gone), failing - len(gone), sum(d[0] == name for d in docs))
                out.append((part, order, step, *counts, sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in out}


def test_filter_audit_equals_applying_every_order(spark, tmp_path):
    """Made-up texts that fail any mix of the filters; some have no label, some a null in it."""
    pick = random.Random(9)
    rows = []
    for doc_id in range(400):
        words = [f"w{pick.randrange(pick.choice([20, 5000]))}" for _ in range(pick.choice([10, 49, 50, 120]))]
        words += pick.choices(["É", "CAPITAL", "#tag", "a|b"], k=pick.choice([0, 0, 1, 12]))
        rows.append((doc_id, " ".join(words), pick.choice(["hot", "hot", "b", "", None])))
    rows += [(400 + i, *pick.choice(rows)[1:]) for i in range(150)] + [(600, None, "b"), (601, "", "hot"), (602, "x " * 90_000, None)]
    labels = {d: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for d in range(0, 600, 2)}
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    marks = spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int")
    marks.write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_filter_audit(spark, str(tmp_path))
    assert ", ".join(f"{n} {t.replace('bigint', 'long')}" for n, t in found.dtypes) == filter_audit.AUDIT_DDL
    found = [tuple(r) for r in found.collect()]
    assert len(found) == 3 * 600 and set(found) == plain_audit(rows, labels)


def test_filter_audit_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (None, "x", 1)], "doc_id long, text string, failed int")
    found = audit_filters(docs.selectExpr("*", "'s' AS source", "0 AS good"), labels).where("filter_order = 'EABCD'").collect()
    by_step = {r.step: r for r in found}
    assert (by_step[1].removed, by_step[2].removed, by_step[2].redundant) == (2, 1, 2)
    assert (by_step[1].good_lost, by_step[1].toxic_lost, by_step[2].toxic_lost) == (1, 1, 1)
    assert audit_filters(docs.selectExpr("*", "'s' AS source").limit(0), labels).count() == 0
