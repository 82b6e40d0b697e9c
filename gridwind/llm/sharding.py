"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. All start spread over the shards; in every
round, documents move to the shard that already holds most of their neighbours, in exchange for
others or as far as its quota of free places allows. Linked documents in one shard are interchangeable,
so the rounds work on their numbers per group and shard. Documents without links then
fill the shards up, so that their row counts differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridwind.llm.storage import landed

PATIENCE = 3  # rounds without fewer documents apart from their neighbours, after which it ends
# Rows numbered by one task.
NUMBERED_TOGETHER = 20_000


def _numbered(rows: DataFrame, group: str, n: int) -> DataFrame:
    """Add ``rank``, the place from 0 of each of the n rows within its group, using many tasks."""
    parts = 1 + n // NUMBERED_TOGETHER
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = rows.groupBy(group, "_part").agg(F.count("*").alias("_n")).select(
        group, "_part", (F.sum("_n").over(Window.partitionBy(group).orderBy("_part"))
                         - F.col("_n")).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy("doc_id")
    return rows.withColumn("_rank", F.row_number().over(within) - 1).join(
        before, [group, "_part"]).withColumn("rank", F.col("_before") + F.col("_rank")).drop(
        "_part", "_before", "_rank")


def _at(upto: list[int], x) -> Column:
    """The shard whose range of numbers holds x, from the ends of all ranges."""
    return F.filter(F.array(*(F.struct(F.lit(u).alias("upto"), F.lit(s).alias("shard"))
                              for s, u in enumerate(upto))), lambda r: r["upto"] > x)[0]["shard"]


def _allowed(wanted: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move from one shard to another, given how many want to.

    Shards exchange equal numbers, and what else wants in shares a shard's free places.
    """
    swapped = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    left = {pair: n - swapped[pair] for pair, n in wanted.items()}
    for to, places in enumerate(free):
        for pair in sorted((p for p in left if p[1] == to), key=left.get, reverse=True):
            more = min(left[pair], places)
            swapped[pair] += more
            places -= more
    return swapped


def propagate(linked: DataFrame, places: list[int]) -> DataFrame:
    """Where linked documents (link, doc_id) go: (link, shard, n), using ``places`` of each shard.

    They start at random in proportion to the free places. In every round, each group wants to gather in one
    of its shards. Shards exchange documents or take them in where they have room, until that
    brings no more neighbours together.
    """
    upto = list(accumulate(places))
    start = _at(upto, F.pmod(F.xxhash64("doc_id"), F.lit(max(1, upto[-1]))))
    cells = landed(linked.groupBy("link", F.coalesce(start, F.lit(0)).alias("shard")).agg(
        F.count("*").alias("n")), "cells")
    parts = 1 + cells.count() // NUMBERED_TOGETHER
    part = F.pmod(F.xxhash64("link"), F.lit(parts))
    turn, idle, least = 0, 0, None
    while idle < PATIENCE:
        turn += 1
        used = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [max(0, n - used.get(s, 0)) for s, n in enumerate(places)]
        # A shard that one group fills is done: others of the group gather in the next best.
        open_ = cells.where(F.col("n") < F.get(F.array(*map(F.lit, places)), "shard"))
        # Chance names the shard to join, the more likely the more of the group it holds.
        chance = (F.shiftrightunsigned(F.xxhash64("link", "shard", F.lit(turn)), 11) + 1) / float(1 << 53)
        goal = open_.groupBy("link").agg(
            F.max_by("shard", F.log(chance) / F.pow("n", F.lit(2))).alias("to"),
            (F.sum("n") - F.max("n")).alias("_apart")).where("_apart > 0")
        goal = landed(goal, "goals")
        apart = goal.agg(F.sum("_apart")).first()[0] or 0
        idle = idle + 1 if least is not None and apart >= least else 0
        least = apart if least is None else min(least, apart)
        if not apart:
            break
        moves = landed(open_.join(goal, "link").where("shard <> to").select("link", "shard", "to", "n"), "moves")
        wanted = {(r["shard"], r["to"]): r["n"] for r in
                  moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        allowed = F.create_map(*(F.lit(x) for (a, b), n in _allowed(wanted, free).items()
                                 for x in (a * len(places) + b, n)))[F.col("shard") * len(places) + F.col("to")]
        # What may move is shared out, so that no task has to rank all who want to.
        share = F.floor(allowed / parts) + (part < allowed % parts).cast("long")
        ahead = F.sum("n").over(Window.partitionBy("shard", "to", part).orderBy("link")) - F.col("n")
        moved = moves.withColumn("moved", F.least("n", share - ahead)).where("moved > 0")
        cells = landed(cells.unionByName(moved.select("link", "shard", (-F.col("moved")).alias("n")))
                       .unionByName(moved.select("link", F.col("to").alias("shard"),
                                                 F.col("moved").alias("n")))
                       .groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
    return cells


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the UTF-8 length of the text plus 8; a null text counts as empty.
    Slots run from 0 without gaps in every shard, and shards differ by one row at most. Other columns
    are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = landed(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "sizes")
    total = rows.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]
    groups = landed(rows.groupBy("link").agg(F.count("*").alias("_n")).where("_n > 1"), "groups")
    linked = landed(_numbered(rows.join(groups, "link"), "link", total), "linked")
    # Large groups choose first, small ones fit in between.
    large = F.col("_n") > total // shards // 4
    cells = propagate(linked.where(large), places)
    used = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    cells = cells.unionByName(propagate(
        linked.where(~large), [max(0, n - used.get(s, 0)) for s, n in enumerate(places)]))
    upto = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    homes = cells.withColumn("upto", upto).groupBy("link").agg(
        F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("homes"))
    settled = linked.join(homes, "link").withColumn("shard", F.filter(
        "homes", lambda h: h["upto"] > F.col("rank"))[0]["shard"]).drop("homes", "rank", "_n")
    settled = landed(_numbered(settled, "shard", total).withColumnRenamed("rank", "slot"), "settled")
    limit = F.get(F.array(*map(F.lit, places)), "shard")
    inside = settled.where(F.col("slot") < limit)
    taken = {r["shard"]: r["n"] for r in inside.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    # Everybody else takes the places that are left, shard after shard.
    others = rows.join(groups, "link", "left_anti").unionByName(
        settled.where(F.col("slot") >= limit).select(*rows.columns))
    others = _numbered(others.withColumn("_all", F.lit(0)), "_all", total)
    gaps, at = [], 0
    for s in range(shards):
        start = taken.get(s, 0)
        gaps.append(F.struct(F.lit(at + places[s] - start).alias("upto"), F.lit(s).alias("shard"),
                             F.lit(start - at).alias("shift")))
        at += places[s] - start
    filled = others.withColumn("_gap", F.filter(
        F.array(*gaps), lambda g: g["upto"] > F.col("rank"))[0]).withColumn(
        "shard", F.col("_gap.shard")).withColumn("slot", F.col("rank") + F.col("_gap.shift"))
    columns = ["doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long")]
    return inside.select(*columns).unionByName(filled.select(*columns))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
