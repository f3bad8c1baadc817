"""Connected groups of linked documents, found without gathering the links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialize, release


def union_find(links: pd.DataFrame) -> pd.DataFrame:
    """The same groups with one link from each member to the smallest one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    pairs = [(x, r) for x in parent if (r := root(x)) != x]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, group_id) for every end of `links` (a, b); group_id is the smallest member.

    Each partition first unites its own links. The remaining ones are joined up
    by alternating star steps: every node links its larger neighbours, then its
    smaller ones, to the smallest it knows, until nothing changes. The number of
    steps grows with the logarithm of the longest chain. Each step is stored, so
    a lost executor costs one step.
    """

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if found:
            yield union_find(pd.concat(found))

    def relink(edges: DataFrame) -> DataFrame:
        """Link the neighbours `b` of each `a`, and `a` itself, to the smallest of them."""
        least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return edges.join(least, "a")

    known, state = materialize(links.mapInPandas(unite, "a long, b long"), "links"), None
    while True:
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = relink(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        linked = relink(large)
        small = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            linked.select("a", F.col("least").alias("b"))
        )
        before, known = known, materialize(small.where("a != b").distinct(), "links")
        release(before)
        now = known.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    members = known.select(F.col("a").alias("member"), F.col("b").alias("group_id"))
    roots = known.select(F.col("b").alias("member"), F.col("b").alias("group_id")).distinct()
    return members.unionByName(roots)
