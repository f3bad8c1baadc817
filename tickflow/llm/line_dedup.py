"""Lines that many documents share, dropped from all of them but one.

Every line becomes a small row: a digest of the line, its document and its
position. These rows are range-partitioned by digest, then document, then
position, so that even a line found in a third of all documents is spread over
many tasks. Each task streams through its sorted slice, meets the occurrences of
a line one after the other and decides which of them go. Lines that may go on in
the slice before or after are settled from a summary of the slices' ends. What
comes out is one compressed bitmap per document that says which lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain, compress, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.session import materialize
from tickflow.sources.files import read_landed

WHITE_SPACE = b" \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
NO_ID = -(1 << 63)
ROWS_PER_BATCH = 50_000

LINE = pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("version", pa.int64()), ("position", pa.int32())])
LINE_DDL = "key binary, doc_id long, version long, position int"
FOUND = LINE.append(pa.field("newest", pa.list_(pa.int64())))
FOUND_DDL = f"{LINE_DDL}, newest array<long>"
KEPT = T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        columns = [pa.array(values, f.type) for values, f in zip(zip(*chunk), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without the white space around it and with A-Z lower-cased; null for a short one."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode(errors="replace")) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def repeats(rows: Iterable[tuple], min_documents: int) -> Iterator[tuple]:
    """Which lines of one slice go, from rows (key, doc_id, version, position) sorted with the largest doc_id first.

    Yields FOUND rows of three kinds: without a key, a line that goes; with a key
    only, a line that cannot be judged from this slice alone; with `newest` too, the
    largest doc_ids (`min_documents` at most) that hold a key at an end of the slice.
    """
    at_start, held, newest, key = True, [], [], None
    for key, run in groupby(rows, key=itemgetter(0)):
        held, newest, n_documents, last = [], [], 0, None
        for _, doc_id, version, position in run:
            if doc_id != last:
                n_documents, last = n_documents + 1, doc_id
                if n_documents <= min_documents:
                    newest.append(doc_id)
            if at_start:
                yield key, doc_id, version, position, None
            elif n_documents >= min_documents:
                for line in held:
                    yield None, *line, None
                held = []
                yield None, doc_id, version, position, None
            elif n_documents > 1:
                held.append((doc_id, version, position))
        if at_start:
            yield key, None, None, None, newest
        at_start = False
    if newest:
        for line in held:
            yield key, *line, None
        yield key, None, None, None, newest


def document_key() -> list[Column]:
    """What tells documents apart: the id, and a hash of the text in case an id is used twice."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("version")]


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, version, keep) for each document of `docs` (doc_id, text) that loses lines.

    A line of at least `min_chars` characters that occurs in `min_documents`
    documents or more goes, with all its repeats, from every document but the one
    with the largest doc_id. `keep` is a zlib-compressed bitmap with a bit per
    line, set where the line stays; lines beyond its end stay. Rows that share a
    doc_id count as one document, and so do rows without one, as the smallest.
    Null and empty texts lose nothing; an empty table gives an empty result.
    """

    def key_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            (key, doc_id, version, position)
            for doc_id, version, text in rows_of(batches)
            for position, line in enumerate(text.split(b"\n"))
            if (key := line_key(line, min_chars))
        )
        return in_batches(lines, LINE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(repeats(rows_of(batches), min_documents), FOUND)

    texts = docs.where("text IS NOT NULL").select(*document_key(), F.col("text").cast("binary"))
    lines = materialize(texts.mapInArrow(key_lines, LINE_DDL), "line-keys")
    order = ["key", F.desc("doc_id"), "position"]
    found = materialize(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find, FOUND_DDL), "line-repeats"
    )
    # Two summaries per slice at most, so the table of the slices' ends is small however many lines there are.
    ends = found.where("newest IS NOT NULL").groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("newest"))), asc=False).alias("newest")
    )
    frequent = ends.where(F.size("newest") >= min_documents).select("key", F.col("newest")[0].alias("keeper"))
    judged_late = found.where("key IS NOT NULL AND newest IS NULL").join(F.broadcast(frequent), "key")
    dropped = found.where("key IS NULL").unionByName(
        judged_late.where("doc_id != keeper").drop("keeper")
    )
    return dropped.groupBy("doc_id", "version").agg(F.collect_list("position").alias("lines")).select(
        "doc_id", "version", bitmap_without("lines").alias("keep")
    )


@F.pandas_udf(T.BinaryType())
def bitmap_without(lines: pd.Series) -> pd.Series:
    def bitmap(dropped: np.ndarray) -> bytes:
        keep = np.ones((dropped.max() // 8 + 1) * 8, dtype=bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep))

    return lines.map(bitmap)


@F.pandas_udf(KEPT)
def kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    """Each text with the lines that its bitmap keeps; all of them where there is none."""

    def apply(text: str | None, keep: bytes | None) -> tuple[str | None, int, int]:
        if keep is None:
            return text, 1 + (text or "").count("\n"), 0
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()
        kept = list(compress(lines, chain(bits, repeat(1))))
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    return pd.DataFrame([apply(t, k) for t, k in zip(texts, bitmaps)], columns=["text", "n_lines", "n_dropped"])


def with_kept_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row, kept) for every row of `docs`: the row itself, and what `kept_lines` makes of its text."""
    bitmaps = keep_bitmaps(docs, min_chars, min_documents)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *document_key())
    return rows.join(bitmaps, ["doc_id", "version"], "left").select(
        "row", kept_lines("row.text", "keep").alias("kept")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` without the lines that `keep_bitmaps` drops; other columns stay as they are."""
    done = with_kept_lines(docs, min_chars, min_documents)
    return done.select(*[F.col(f"{'kept' if c == 'text' else 'row'}.`{c}`") for c in docs.columns])


def corpus_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them go, and a digest of the text that stays."""
    docs = read_landed(spark, data_dir, "documents").select("doc_id", "text")
    return with_kept_lines(docs).select(
        "row.doc_id", "kept.n_lines", "kept.n_dropped",
        F.sha2(F.coalesce("kept.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
