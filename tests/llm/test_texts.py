"""SentencePiece transducer, web archives, language model and pipeline."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

import corpus_pipeline
from tickflow.llm import language_model as lm
from tickflow.llm import warc
from tickflow.llm.sentence_pieces import corpus_sentence_pieces, encode_pieces, transducer
from tickflow.llm.tokenizing import default_tokenizer

MODEL = "piece_bpe_32k.model"


def test_shortest_paths_are_the_library_ids():
    library = SentencePieceProcessor(model_file=default_tokenizer(MODEL))
    pieces, pick = transducer(default_tokenizer(MODEL)), random.Random(2)
    texts = ["".join(pick.choices("  ▁\n\taeiounthrsé.,ＡA1梦门", k=pick.randrange(40))) for _ in range(1500)]
    for text in [*texts, " " * 70 + "x", "x" * 3000]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_best_scored_paths_are_the_library_ids(tmp_path, byte_fallback):
    pick = random.Random(4)
    parts = ["an", "to", "ri", "e", "mel", "so", "aa", "th", "ing", "b"]
    lines = [" ".join("".join(pick.choices(parts, k=pick.randint(1, 5))) for _ in range(12)) for _ in range(800)]
    SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_prefix=f"{tmp_path}/unigram", model_type="unigram", vocab_size=400,
        byte_fallback=byte_fallback, hard_vocab_limit=False, minloglevel=2,
    )
    library = SentencePieceProcessor(model_file=f"{tmp_path}/unigram.model")
    pieces = transducer(f"{tmp_path}/unigram.model")
    odd = ["".join(pick.choices("  aaaentorimlsthgb梦é?", k=pick.randrange(40))) for _ in range(800)]
    for text in [*lines, *odd, "", "a" * 2000, " ".join(lines[:100])]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text)


def test_texts_survive_encoding(spark, sf0001):
    rows = [(1, None, 0), (2, "", 0), (None, "no id", 0), (4, "a  b \n é梦 ", 0), (4, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = encode_pieces(docs, default_tokenizer(MODEL)).collect()
    assert [(r.doc_id, r.decoded) for r in back] == [(d, t or "") for d, t, _ in rows]
    digests = {r.doc_id: r.decoded_sha256 for r in corpus_sentence_pieces(spark, sf0001).collect()}
    for doc in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        assert digests[doc.doc_id] == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_archived_pages_read_back(spark, tmp_path):
    long_page = "<p>é</p>" * 200
    rows = [(1, "http://a/", long_page), (7, "http://b/\r\nX: y", long_page), (3, None, long_page), (4, "http://c/", None),
            (5, "http://d/", "short"), (6, "http://e/", "short"), (8, "http://f/", "\r\n\r\nWARC/1.1\r\n" * 90), (None, "http://g/", "")]
    (tmp_path / "in").mkdir()
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/in/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.page_archives(spark, f"{tmp_path}/in").collect()}
    want = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == long_page and page_id != 7
        want[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)
    assert found == want


def test_captures_join_by_concurrent_ids(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "hello"), (1, "http://a/", "hello")], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"file://{tmp_path}/w")
    capture, = warc.assemble_captures(warc.read_records(spark, f"file://{tmp_path}/w")).collect()
    assert bytes(capture.response.payload) == b"hello" and capture.request.http_header.startswith("GET http://a/")
    assert b"page_id: 1" in bytes(capture.metadata.payload)


def test_expected_counts_and_likelihood_equal_sums_over_all_paths():
    random_ = np.random.default_rng(1)
    model = lm.HiddenMarkovModel.from_counts(*[random_.random(s) for s in ((lm.STATES,), (lm.STATES,) * 2, (lm.CLASSES, lm.STATES))])
    sequences = [np.array([3, 9, 3]), np.array([5]), np.array([9, 9])]
    found = model.forward(np.concatenate(sequences), np.array([3, 1, 2]))
    for sequence, log in zip(sequences, found):
        paths = np.ndindex(*[lm.STATES] * len(sequence))
        total = sum(
            model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[c, s] for c, s in zip(sequence, p))
            for p in paths
        )
        assert log == pytest.approx(math.log(total))
    start, move, emit, log = model.expected_counts(np.concatenate(sequences), np.array([3, 1, 2]))
    assert log == pytest.approx(found.sum())
    assert (start.sum(), move.sum(), emit.sum()) == pytest.approx((3, 3, 6))
    assert emit.sum(axis=1)[[3, 5, 9]] == pytest.approx([2, 1, 3])
    better = lm.HiddenMarkovModel.from_counts(start, move, emit)
    assert better.forward(np.concatenate(sequences), np.array([3, 1, 2])).sum() > found.sum()


def test_score_is_the_sum_over_all_paths_of_the_trained_model(spark, monkeypatch):
    models, train = [], lm.trained_model
    monkeypatch.setattr(lm, "trained_model", lambda *args: models.append(train(*args)) or models[-1])
    many = [f"w{i}" for i in range(4300)]  # more words than have a class of their own
    texts = ["W1 w2 w1", "w2 w4299 w3", "w4299 new w1", "", " ".join(many), " ".join(many[:4000]), "w1 w2 w1"]
    rows = [(i, text, i == 2) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}

    counts = Counter(w for _, text, held_out in rows if not held_out for w in [*text.lower().encode().split(), b""])
    own = {w: i for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[: lm.OWN_CLASSES])}
    place = lambda w: own.get(w, lm.ending_class(w))
    weight = lambda c: sum(n + 0.5 for w, n in counts.items() if place(w) == c) + 0.5 * (c >= lm.OWN_CLASSES)
    model = models[0]
    for i in (0, 1, 2, 3, 6):
        tokens = [*texts[i].lower().encode().split(), b""]
        classes = [place(w) for w in tokens]
        chance = sum(
            model.start[p[0]] * math.prod(model.move[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[c, s] for c, s in zip(classes, p))
            for p in np.ndindex(*[lm.STATES] * len(tokens))
        )
        within = math.prod((counts[w] + 0.5) / weight(c) for w, c in zip(tokens, classes))
        assert found[i].score == pytest.approx(math.log10(chance * within))
        assert found[i].n_known == sum(w in counts for w in tokens)


def test_parts_within_a_text_do_not_count_as_starts():
    random_ = np.random.default_rng(5)
    model = lm.HiddenMarkovModel.from_counts(*[random_.random(s) for s in ((lm.STATES,), (lm.STATES,) * 2, (lm.CLASSES, lm.STATES))])
    sequences = [random_.integers(lm.CLASSES, size=n) for n in (3 * lm.SEGMENT_TOKENS + 5, 7, lm.SEGMENT_TOKENS)]
    tokens, lengths, begins = lm.segments(sequences)
    assert (len(tokens), lengths.sum(), begins.sum()) == (sum(map(len, sequences)), len(tokens), 3)
    start, _, emit, log = model.expected_counts(tokens, lengths, begins)
    assert (start.sum(), emit.sum()) == pytest.approx((3, len(tokens)))
    whole = model.forward(np.concatenate(sequences), np.array([len(s) for s in sequences])).sum()
    assert log == pytest.approx(whole, rel=1e-3)


def test_scores_of_odd_and_held_out_texts(spark):
    pick = random.Random(3)
    word = lambda kind: f"{kind}{pick.randrange(30)}"
    rows = [(i, " ".join(word("ab"[i % 2]) for _ in range(60)), i % 5 == 1) for i in range(400)]
    rows += [(500, None, True), (501, "", False), (None, "Never SEEN never", True), (502, "a1 " * 30000, True)]
    scores = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    by_id = {r.doc_id: r for r in scores}
    train = [w for _, t, h in rows if not h for w in [*t.lower().split(), ""]]
    total, kinds = len(train), len(set(train))
    base = lambda words: sum(math.log10((train.count(w) + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
    assert all(r.train_tokens == total and math.isfinite(r.score) for r in scores)
    assert by_id[500].base_score == by_id[501].base_score == pytest.approx(base([""]))
    assert by_id[None].base_score == pytest.approx(base(["never", "seen", "never", ""])) and by_id[None].n_known == 1
    assert by_id[502].n_tokens == 30001
    held_out = [r for r in scores if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    empty = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert lm.score_texts(empty).count() == 0


def test_every_stage_keeps_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > left[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == left[-1]
