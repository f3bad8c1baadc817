"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.grouping import connected_groups
from tickflow.llm.shingles import shingle_set
from tickflow.session import materialize, release
from tickflow.sources.files import read_landed

SLOTS = 337  # a prime
MISSED = 1 / 79_000  # the largest chance that a pair just similar enough shares no band
PAIRS_PER_MEMBER = 4
RARE = 8
HUBS_GROW = 16
EMPTY = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def super_minhash(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Signatures (n, SLOTS) of `n` sets; `owner` says which set each element belongs to.

    Every element visits the slots in an order of its own, one per step, and
    offers the value (step, hash); a slot keeps its least offer. An offer of a
    later step is never less, so a set is finished as soon as all its slots are
    taken: a large set after one or two steps instead of one per slot. The slot
    orders make the values of a signature correlated, which lowers the variance
    of the share of equal slots against independent ones.
    """
    signature = np.full(n * SLOTS, EMPTY)
    elements = mix(elements.astype(np.uint64))
    stride = elements % np.uint64(SLOTS - 1) + np.uint64(1)
    slot = mix(elements + np.uint64(1)) % np.uint64(SLOTS)
    base = owner.astype(np.uint64) * np.uint64(SLOTS)
    for step in range(SLOTS):
        at = (base + slot).astype(np.int64)
        taken = signature[at] >> np.uint64(54) < np.uint64(step)
        value = mix(elements + np.uint64(step + 2)) >> np.uint64(10) | np.uint64(step << 54)
        free = ~taken
        np.minimum.at(signature, at[free], value[free])
        unfinished = (signature.reshape(n, SLOTS) == EMPTY).any(axis=1)
        going = unfinished[owner]
        if not going.any():
            break
        elements, stride, slot, base, owner = (x[going] for x in (elements, stride, slot, base, owner))
        slot = (slot + stride) % np.uint64(SLOTS)
    return signature.reshape(n, SLOTS)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and slots per band that find pairs of `percent` % similarity: the longest bands that do.

    At 80 %, 48 bands of 7 slots miss a pair with a chance of (1 - 0.8^7)^48.
    """
    for rows in range(SLOTS, 0, -1):
        bands = SLOTS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    raise ValueError(f"pairs of {percent} % similarity cannot be found reliably")


def band_keys(signature: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """One hash per set and band, over the band's number and its slots."""
    rows = signature[:, : bands * band_rows].reshape(-1, bands, band_rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for i in range(band_rows):
        keys = mix(keys * np.uint64(31) + rows[:, :, i])
    return keys.view(np.int64)


def signed_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, same, bands): `same` is equal for equal sets; `bands` are bucket keys."""
    n_bands, band_rows = band_shape(percent)
    sets = docs.select(F.col("doc_id").cast("long"), F.array_sort(shingle_set("text", words)).alias("set"))
    prepared = sets.select(
        "doc_id", F.size("set").cast("long").alias("n_shingles"),
        F.xxhash64("set").alias("same_a"), F.hash("set").alias("same_b"), "set",
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                counts = batch.column(1).to_numpy()
                elements = batch.column(4).flatten().to_numpy().view(np.uint64)
                signature = super_minhash(elements, np.repeat(np.arange(len(counts)), counts), len(counts))
                keys = band_keys(signature, n_bands, band_rows)
                offsets = pa.array(np.arange(0, keys.size + 1, n_bands, dtype=np.int32))
                bands = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], bands], ["doc_id", "n_shingles", "same_a", "same_b", "bands"]
                )

    schema = "doc_id long, n_shingles long, same_a long, same_b int, bands array<long>"
    return prepared.mapInArrow(sign, schema)


def rows_with_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The `rows` whose `column` is among `ids` (one column of whole numbers).

    The ids are stored as one mask for every 64 neighbouring numbers. So they are
    small enough for Spark to send to each task, where a plain list would have
    made it move all the rows, texts included.
    """
    (name,) = ids.columns
    block = lambda x: F.shiftright(x, 6)
    place = lambda x: F.col(x).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place(name))
    masks = materialize(ids.groupBy(block(name).alias("id_block")).agg(F.bit_or(bit).alias("id_mask")), "id-masks")
    return rows.join(masks, (block(column) == F.col("id_block")) & (F.getbit("id_mask", place(column)) == 1), "left_semi")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) whose full shingle sets have at least `percent` % in common."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"), common.alias("common"))
        .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))
        .select("a", "b")
    )


def sift_crowd(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, tuple]:
    """Bucket `members` that may still link with many others, pairs (a, b) for the rest, and the stored tables behind them.

    A pair of different groups either shares a rare shingle, one that at most
    RARE of these documents have, or has none of its rare shingles in common.
    Pairs of the first kind are found through those shingles. In the second kind,
    a document's rare shingles add to the union only. With the least set size of
    the bucket this bounds the similarity it can reach there, so leaving out
    members whose bound is too low loses no link. Column `rare` counts the rare
    shingles of a member: the fewer, the more typical it is.
    """
    # One row per document, with its buckets, so that no join repeats it.
    held = sets.join(members.groupBy("doc_id", "group_id").agg(F.collect_set("bucket").alias("buckets")), "doc_id")
    shingle = held.select("doc_id", F.explode("set").alias("shingle"))
    holders = shingle.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    rare = materialize(shingle.join(holders, "shingle"), "rare-shingles")
    facts = materialize(
        held.select("doc_id", "group_id", "buckets", F.size("set").alias("size"))
        .join(rare.groupBy("doc_id").agg(F.count("*").alias("rare")), "doc_id", "left").fillna(0, ["rare"]),
        "set-sizes",
    )

    sized = facts.select("doc_id", "group_id", "size", "rare", F.explode("buckets").alias("bucket"))
    least = sized.groupBy("bucket").agg(F.min("size").alias("least"))
    union = F.greatest("size", F.col("rare") + F.col("least"))
    able = sized.join(least, "bucket").where(100 * (F.col("size") - F.col("rare")) >= percent * union)

    common = rare.where("n > 1").select("shingle", "doc_id")
    shared = common.alias("one").join(common.alias("other"), "shingle").where("one.doc_id > other.doc_id")
    shared = shared.groupBy(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).count()
    one, other = (facts.select(F.col("doc_id").alias(x), F.struct("group_id", "size", "rare").alias(f"of_{x}")) for x in "ab")
    most = F.least(*[F.col(f"of_{x}.size") - F.col(f"of_{x}.rare") for x in "ab"]) + F.col("count")
    close = shared.join(one, "a").join(other, "b").where("of_a.group_id != of_b.group_id")
    close = close.where(100 * most >= percent * (F.col("of_a.size") + F.col("of_b.size") - most))
    return able.select("doc_id", "bucket", "group_id", "rare"), close.select("a", "b"), (rare, facts)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked if their sets of `words`-word shingles have at least
    `percent` % of their union in common; component_id is the smallest doc_id
    that links lead to, and the document with that id is kept. Documents without
    words link to nothing. Rows that share a doc_id count as one document; rows
    without one are not linked, and kept. Other columns are ignored.

    Equal sets are united first and only one document of each goes on. In a
    crowded bucket, members that could only reach `percent` with a few others are
    compared with those, all others with the most typical member, and the groups
    so found are merged. Each further turn compares those still apart with HUBS_GROW
    times as many members. So a large group of copies costs a few comparisons per member, and
    every pair that shares a bucket is compared, already connected, or too unlike to
    be linked. An empty table gives an empty result.
    """
    signed = materialize(signed_documents(docs, words, percent), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["same_a", "same_b", "n_shingles"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = materialize(
        filled.select("doc_id", *same).join(first.where("copies > 1"), same)
        .where("doc_id != first_id").select("doc_id", "first_id"),
        "copies",
    )
    buckets = filled.join(copied, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket"), "bucket-members")
    counted = materialize(signed.select("doc_id", "n_shingles"), "shingle-counts")
    release(signed)

    candidates = materialize(members.select("doc_id").distinct(), "candidates")
    sets = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]).select("doc_id", shingle_set("text", words).alias("set")),
        "shingle-sets",
    )

    links = groups = None
    grouped, turn = members.withColumn("group_id", F.col("doc_id")), 0
    while True:
        # Pairs still to compare: of one bucket, but not yet of one group. Other buckets are done.
        sizes = grouped.groupBy("bucket", "group_id").agg(F.count("*").alias("n"))
        open_pairs = sizes.groupBy("bucket").agg(
            F.sum("n").alias("n"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")
        ).where("pairs > 0")
        is_crowded = (F.col("pairs") > PAIRS_PER_MEMBER * F.col("n")).alias("crowded")
        open_buckets = materialize(open_pairs.select("bucket", is_crowded), "open-buckets")
        if open_buckets.isEmpty():
            break
        left = materialize(grouped.join(open_buckets, "bucket"), "open-members")
        one, other = (left.where("NOT crowded").alias(side) for side in ("one", "other"))
        pairs = one.join(other, "bucket").where("one.group_id != other.group_id AND one.doc_id > other.doc_id")
        pairs = pairs.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
        crowd, used = None, [open_buckets, left]
        if not open_buckets.where("crowded").isEmpty():
            able, close, behind = sift_crowd(left.where("crowded").drop("crowded"), sets, percent)
            able = materialize(able.withColumn("lot", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS_GROW**turn))), "crowd")
            used += [able, *behind]
            hubs = able.groupBy("bucket", "lot").agg(
                F.min_by(F.struct("doc_id", "group_id"), F.struct("rare", F.xxhash64("doc_id", F.lit(turn)))).alias("hub")
            ).drop("lot")
            met = able.join(hubs, "bucket").where("group_id != hub.group_id")
            pairs = pairs.unionByName(met.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))).unionByName(close)
            # A hub has met all others of its bucket.
            crowd = able.join(hubs.select("bucket", "hub.doc_id"), ["bucket", "doc_id"], "left_anti").select("doc_id", "bucket")
        found = confirmed_links(pairs.distinct(), sets, percent)
        used.append(links)
        links = materialize(links.unionByName(found) if links else found, "confirmed-links")
        groups = connected_groups(links).withColumnsRenamed({"member": "doc_id"})
        if crowd is None:
            release(*filter(None, used))
            break
        used.append(grouped)
        grouped = materialize(
            crowd.join(groups, "doc_id", "left").select("doc_id", "bucket", F.coalesce("group_id", "doc_id").alias("group_id")),
            "grouped-members",
        )
        release(*filter(None, used))
        turn += 1
    release(members, candidates, sets)

    if groups is None:
        groups = copied.select("doc_id", F.col("first_id").alias("group_id")).limit(0)
    groups = groups.withColumnRenamed("doc_id", "member")
    united = counted.join(copied, "doc_id", "left")
    united = united.withColumn("member", F.coalesce("first_id", "doc_id")).join(groups, "member", "left")
    component = F.coalesce("group_id", "member")
    return united.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of `docs` (doc_id, text, ...) per group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a stored number, not by doc_id, so a document that
    landed twice is kept once, and rows without a doc_id are compared like others.
    Rows without words are all kept.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row"))
    rows = materialize(rows, "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), "row.text"), words, percent)
    ids = rows.select("number", "row.doc_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", "number")
    kept = (
        groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
        .groupBy("component_id").agg(F.min_by("number", order).alias("number")).select("number")
    )
    return rows_with_ids(rows, "number", kept).select("row.*")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` by their 4-word shingles."""
    return near_duplicate_groups(read_landed(spark, data_dir, "documents"), words=4)
