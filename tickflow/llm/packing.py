"""Packing documents into training sequences of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tokenizing import default_tokenizer, lists_of_rows, text_encoder
from tickflow.session import materialize
from tickflow.sources.files import read_landed

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 16_384
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Encode `docs` (doc_id, text) and cut what exceeds `capacity` ids into pieces.

    Each text is encoded whole (a null one as empty) and ends with `end_id`.
    A document of at most `capacity` ids is one piece. Of a longer one every
    piece is full but the first, which takes the remainder. Repeated rows and
    null doc_ids stay documents of their own; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_ids, texts in lists_of_rows(batch):
                rows = []
                for doc_id, found in zip(doc_ids, encoder.encode(texts)):
                    ids = found + end
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    cuts = [0, *range(first, n + 1, capacity)]
                    rows += [
                        (doc_id, i, s, e - s, ids[4 * s : 4 * e])
                        for i, (s, e) in enumerate(zip(cuts, cuts[1:]))
                    ]
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInArrow(cut, PIECE_SCHEMA)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each length, longest first.

    Of the open bins with room, a piece goes to the one that leaves the
    smallest sum, over all gaps, of the squared number of open bins with that
    gap; equal sums are settled for the tightest fit. A bin is opened only
    when no open one has room.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_gap = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        left = np.flatnonzero(with_gap[size:])  # gaps that a placement would leave
        if len(left):
            # Moving a bin from gap g to gap r changes the sum by 2 (n[r] - n[g] + 1);
            # a bin that becomes full leaves the count: 1 - 2 n[g].
            change = 2 * (with_gap[left] - with_gap[left + size] + 1)
            if left[0] == 0:
                change[0] = 1 - 2 * with_gap[size]
            rest = int(left[change.argmin()])
            bin_ = open_bins[rest + size].pop()
            with_gap[rest + size] -= 1
        else:
            bin_, rest = opened, capacity - size
            opened += 1
        bins[i], offsets[i] = bin_, capacity - rest - size
        if rest:
            open_bins[rest].append(bin_)
            with_gap[rest] += 1
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, which have a `length` of 1 to `capacity`.

    Pieces are dealt evenly into groups of about `group_pieces`, which are
    packed side by side; each group ends with at most a few bins that are not
    full, so the number of sequences stays within a small fraction of a
    percent of the least possible. Sequence ids are unique, not consecutive.
    `pieces` must be a stored table: its row order deals out the groups and
    settles ties. An empty table gives an empty one.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    returned = [*pieces.columns, "sequence_id", "offset"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("packing_row", ignore_index=True)
        bins, rows["offset"] = sum_of_squares_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["packing_group"] + bins * groups
        return rows[returned]

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return (
        pieces.withColumn("packing_row", F.monotonically_increasing_id())
        .withColumn("packing_group", F.pmod(F.xxhash64("packing_row"), F.lit(groups)))
        .groupBy("packing_group")
        .applyInPandas(pack, f"{fields}, sequence_id long, offset long")
    )


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: (sequence_id, doc_ids, lengths, ids).

    `placed` is the result of `pack_pieces` over pieces that carry their `ids`.
    A sequence holds at most its capacity, so each group is small.
    """
    part = F.struct("offset", "doc_id", "length", "ids")
    return (
        placed.groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.expr("aggregate(parts.ids, CAST('' AS BINARY), (a, b) -> a || b)").alias("ids"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document goes: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = cut_documents(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(materialize(pieces, "document-pieces"))


def corpus_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all `documents` into as few 2048-token sequences as the method finds."""
    return pack_documents(read_landed(spark, data_dir, "documents"), default_tokenizer())
