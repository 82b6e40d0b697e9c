"""Links between similar sets that share a bucket, and the groups they form.

Shared by the near-duplicate operators: each brings its own signatures and sets,
this module finds the pairs to check, checks them exactly and joins links into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridwind.llm.storage import landed

# Members of a crowded bucket that one task compares with as many others.
BLOCK = 512


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets have at least this Jaccard similarity."""
    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.concatenate([np.frombuffer(v.as_buffer(), "<u4") for v in (x, y)])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= similarity * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").mapInArrow(
        check, "a long, b long")


def _compare_block(rows: pa.Table, similarity: float) -> pa.Table:
    """Links that join each open member with all similar members of the block."""
    ids = rows.column("id").to_numpy()
    opens = np.flatnonzero(rows.column("open").to_numpy())
    sets = [np.frombuffer(v.as_buffer(), "<u4") for v in rows.column("units")]
    sizes = np.array([len(x) for x in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only units of several members can be shared; count them with matrix products.
    number = np.cumsum(count > 1) - 1
    several = count[code] > 1
    column, row = number[code[several]], np.repeat(np.arange(len(sets)), sizes)[several]
    shared = np.zeros((len(opens), len(sets)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 2048):
        here = (column >= at) & (column < at + 2048)
        holds = np.zeros((len(sets), 2048), np.float32)
        holds[row[here], column[here] - at] = 1
        shared += holds[opens] @ holds.T
    similar = shared >= similarity * (sizes[opens, None] + sizes - shared)
    group = np.unique(ids, return_inverse=True)[1]  # equal for members already joined
    links = []
    for i, near in zip(opens, similar):
        near = np.flatnonzero(near & (group != group[i]))
        for joined, first in zip(*np.unique(group[near], return_index=True)):
            other = near[first]
            links.append((min(ids[i], ids[other]), max(ids[i], ids[other])))
            group[group == joined] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                     "b": pa.array([b for _, b in links], pa.int64())})


def linked_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) with a < b that join all similar members of every bucket.

    ``members`` (bucket, id) and ``sets`` (id, units: sorted unsigned 32-bit
    integers) are stored tables. Instead of all pairs, each member is compared with
    one leader of its bucket, so a group of copies costs one pair per member. Only
    members that stay apart from the leader can have other links; they are compared
    with the whole bucket, crowded buckets in blocks, and each block returns no more
    links than it takes to join what is similar.
    """
    rank = F.xxhash64("id")
    heads = members.groupBy("bucket").agg(
        F.min(F.struct(rank.alias("h"), F.col("id"))).alias("_head"), F.count("*").alias("_n"))
    met = landed(members.join(heads.where("_n > 1"), "bucket").select(
        "bucket", "id", "_n", F.least("id", "_head.id").alias("a"),
        F.greatest("id", "_head.id").alias("b")), "met")
    links = landed(_similar_pairs(met.where("a < b").select("a", "b").distinct(), sets, similarity),
                   "links")
    # With two members the leader was the only other one.
    apart = landed(met.where("a < b and _n > 2").join(links, ["a", "b"], "left_anti").select(
        "bucket", "id"), "apart")
    if apart.isEmpty():
        return links
    # Members joined with the leader through other buckets need no other link either.
    joined = components(links)
    apart = landed(apart.join(met.select("bucket", "id", "a", "b"), ["bucket", "id"]).withColumn(
        "leader", F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a"))).join(
        joined.select("id", F.col("component").alias("_own")), "id", "left").join(
        joined.select(F.col("id").alias("leader"), F.col("component").alias("_other")),
        "leader", "left").where("not coalesce(_own = _other, false)").select("bucket", "id"), "apart")
    crowd = apart.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("_opens")).join(
        met.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks")), "bucket")
    opens = apart.join(crowd, "bucket").select(
        "bucket", "id", F.lit(True).alias("open"), F.pmod(rank, "_opens").alias("i"),
        F.explode(F.expr("sequence(0, _blocks - 1)")).alias("j"))
    others = met.join(crowd, "bucket").select(
        "bucket", "id", F.lit(False).alias("open"),
        F.explode(F.expr("sequence(0, _opens - 1)")).alias("i"), F.pmod(rank, "_blocks").alias("j"))
    blocks = opens.unionByName(others)
    more = blocks.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(
        lambda rows: _compare_block(rows, similarity), "a long, b long")
    return landed(links.unionByName(more).distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """The group of every linked item: (id, component), the smallest id it is joined with.

    Union-find on a distributed table: items repeatedly hang themselves and their
    neighbours under the smallest neighbour until every group is a star.
    """
    edges = landed(links.select("a", "b"), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours move to the smallest neighbour, ...
        large = both.where("b > a").join(least, "a").select(
            F.col("root").alias("a"), "b").where("a < b").distinct()
        # ... then each item's smaller neighbours do.
        up = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(up, "b").select(
            F.explode(F.array(F.struct(F.col("root").alias("a"), F.col("a").alias("b")),
                              F.struct(F.col("root").alias("a"), F.col("b").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a < b").distinct()
        edges = landed(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
