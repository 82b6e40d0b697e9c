"""A Merkle tree over a document table, with every document's proof by pointer jumping.

Documents are leaves, ordered within their language; runs of up to eight neighbours are hashed
into their parent until one node is left, and the languages' last nodes are joined in the
same way. A node's segment holds the digests beside it on the way to some ancestor. To begin with
that is its parent; each self-join of the nodes then doubles the distance and appends the
ancestor's own segment, so all nodes reach the root after a few joins, however deep it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridwind.functions.joins import bounded_broadcast
from gridwind.llm.storage import landed

RUN = 8  # neighbours hashed together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FEW = 20_000  # nodes, with their segments, that are sent to all tasks at most
TOP = "top"  # the tree above the languages; theirs are named "" (null) or "+" and the language


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash(text: Column) -> Column:
    """SHA-256 as 32 bytes; digests are hashed as hex text but kept as bytes, half as long."""
    return F.unhex(F.sha2(text, 256))


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document row; ``text`` replaces its text.

    Each field counts as ``-`` if null, else as its length in UTF-8 bytes, ``:`` and its value.
    """
    def field(name: str) -> Column:
        value = text if name == "text" and text is not None else F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
    return _hash(F.concat(*map(field, FIELDS)))


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows, stored, with ``pos`` (from 0 within ``tree``) and ``n``, the rows of the tree.

    Rows are dealt out in order and counted by part, so that no task sorts a whole tree.
    """
    spread = landed(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()),
                    "leaves")
    whole = Window.partitionBy("tree")
    sizes = landed(spread.groupBy("tree", "_part").agg(F.count("*").alias("_size")), "sizes")
    before = sizes.select("tree", "_part", F.sum("_size").over(whole).alias("n"), (
        F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order)) - 1
    return landed(spread.withColumn("_within", within).join(
        bounded_broadcast(before, sizes.count()), ["tree", "_part"]).select(
        *rows.columns, (F.col("_before") + F.col("_within")).alias("pos"), "n"), "positions")


def _side(run: Column, inside: Column) -> Column:
    """The run's digests whose place fulfils ``inside``, joined together."""
    return F.aggregate(F.filter(run, inside), F.lit("").cast("binary"),
                       lambda done, e: F.concat(done, e["digest"]))


def _segment(run: Column, pos: Column) -> Column:
    """What lies left and right of a node in its run."""
    return F.struct(_side(run, lambda e: e["pos"] < pos).alias("left"),
                    _side(run, lambda e: e["pos"] > pos).alias("right"))


def _node(tree: Column, level: Column, pos: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), pos.cast("long").alias("pos"))


def _runs(nodes: DataFrame, level: int, *more: str) -> DataFrame:
    """The parents of nodes (tree, pos, n, node, digest), each with its ``run`` of children.

    ``more`` columns of the children are kept in the run. A tree's only node is its own parent's
    digest, since it has no neighbour to be hashed with.
    """
    children = F.sort_array(F.collect_list(F.struct("pos", "digest", "node", *more)))
    joined = F.aggregate("run", F.lit(""), lambda done, e: F.concat(done, _hex(e["digest"])))
    return nodes.groupBy("tree", F.floor(F.col("pos") / RUN).alias("pos")).agg(
        F.first("n").alias("_n"), children.alias("run")).select(
        "tree", "pos", F.ceil(F.col("_n") / RUN).alias("n"), "run",
        _node(F.col("tree"), F.lit(level), F.col("pos")).alias("node"),
        F.when(F.col("_n") == 1, F.col("run")[0]["digest"]).otherwise(_hash(joined)).alias("digest"))


def _grow(nodes: DataFrame, widest: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above stored ``nodes``, and the last node of every tree.

    ``widest`` is the number of nodes of the largest tree, ``level`` that of ``nodes``.
    """
    levels, last = [], nodes.where("n = 1").select("tree", "node", "digest")
    while widest > 1:
        level, widest = level + 1, -(-widest // RUN)
        nodes = landed(_runs(nodes.where("n > 1"), level), "nodes")
        levels.append(nodes)
        last = last.unionByName(nodes.where("n = 1").select("tree", "node", "digest"))
    return levels, last


def _paths(levels: list[DataFrame]) -> DataFrame:
    """Every node's segments up to the root, nearest first: node, path. The root has none."""
    links = None
    for parents in levels:
        some = parents.select(F.explode("run").alias("e"), "run", F.col("node").alias("upper")).select(
            "e.node", "upper", F.array(_segment(F.col("run"), F.col("e.pos"))).alias("path"))
        links = some if links is None else links.unionByName(some)
    links, distance = landed(links, "links"), 1
    while distance < len(levels):
        # An ancestor at this distance lies above that level or in the top tree. Far ones have many
        # nodes below them but are few, so they are sent to all; near ones have few below.
        upper = links.where((F.col("node.level") > distance) | F.col("upper.tree").eqNullSafe(TOP)).select(
            F.col("node").alias("upper"), F.col("upper").alias("_next"), F.col("path").alias("_more"))
        links = landed(links.join(bounded_broadcast(upper, upper.count(), FEW), "upper", "left").select(
            "node", F.coalesce("_next", "upper").alias("upper"), F.when(
                F.col("_next").isNull(), F.col("path")).otherwise(F.concat("path", "_more")).alias("path")),
            "links")
        distance *= 2
    return links.select("node", "path")


def prove_documents(docs: DataFrame, presented: str = "text") -> DataFrame:
    """Leaf, subroot, root and proof of every document, and whether a presented text fits them.

    ``docs`` has doc_id, source, lang, n_chars and text, all of which may be null; of other
    columns only ``presented`` is read, which names the text to verify. Documents ascend by doc_id
    within their lang, equal ids by digest; each of several equal rows is a leaf.

    Returns doc_id, leaf, subroot (of its language), root, proof_sha256 (of the digests beside
    the way from leaf to root), folded_root (what the presented text and that proof lead to)
    and verified. An empty table gives no rows.
    """
    leaves = _positions(docs.select(
        F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit("")).alias("tree"), "doc_id",
        leaf_digest().alias("digest"), leaf_digest(F.col(presented)).alias("shown")), ["doc_id", "digest"])
    leaves = leaves.withColumn("node", F.lit(None).cast("void"))
    widest = leaves.agg(F.max("n")).first()[0] or 0
    bottom = landed(_runs(leaves, 1, "doc_id", "shown"), "bottom")
    levels, last = _grow(bottom, -(-widest // RUN), 1)
    last = _positions(last.select(F.lit(TOP).alias("tree"), F.col("tree").alias("language"), "node", "digest"),
                      ["language"])
    languages = last.count()
    above, root = _grow(last, languages, 0)
    subroots = bounded_broadcast(last.select(F.col("language").alias("tree"), F.col("digest").alias("subroot")),
                                 languages)
    levels += above
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    nodes = bottom.join(subroots, "tree")
    nodes = nodes.join(_paths(levels), "node", "left") if levels else nodes.withColumn("path", none)
    e = F.col("e")
    alone = (F.size("run") == 1) & (F.col("pos") == 0)
    proofs = nodes.select(F.explode("run").alias("e"), "run", "pos", "subroot", "path").select(
        e["doc_id"].alias("doc_id"), e["digest"].alias("leaf"), "subroot", e["shown"].alias("shown"),
        F.concat(F.when(alone, none).otherwise(F.array(_segment(F.col("run"), e["pos"]))),
                 F.coalesce("path", none)).alias("path"))
    beside = F.transform("path", lambda s: F.concat(_hex(s["left"]), _hex(s["right"])))
    folded = F.aggregate("path", _hex(F.col("shown")), lambda done, s: F.sha2(
        F.concat(_hex(s["left"]), done, _hex(s["right"])), 256))
    top = root.select(F.lower(F.hex("digest"))).first()
    return proofs.select(
        "doc_id", _hex(F.col("leaf")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        F.lit(top and top[0]).cast("string").alias("root"),
        F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
