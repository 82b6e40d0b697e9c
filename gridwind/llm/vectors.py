"""Near-duplicate embeddings by spherical-cap filters from structured random product codes.

A filter is a direction made of one codeword for each half of the dimensions. A vector
passes every filter whose direction it is close enough to; because directions are
products, all of them are found from the scores of its two halves. Similar vectors
pass common filters with near certainty, where their cosine is then computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwind.llm.linking import components
from gridwind.llm.storage import bound_batches, landed

COSINE = 0.93
# 64 codewords for each half make 4096 filters. About one direction in 100 is within reach of
# a vector, so it passes about 40 filters and shares over half of them with a vector of
# cosine 0.93. Vectors in reach of fewer take their nearest 40.
CODEWORDS = 64
REACH = 2.33
LEAST_FILTERS = 40
BLOCK = 1024  # members of a filter compared with as many others by one task


def _codewords(dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(17)
    words = rng.standard_normal((CODEWORDS, dimensions))
    return words / np.linalg.norm(words, axis=1, keepdims=True)


def passed_filters(vectors: np.ndarray) -> np.ndarray:
    """Which filters each unit vector passes: one row of 4096 booleans per vector."""
    half = vectors.shape[1] // 2
    left = vectors[:, :half] @ _codewords(half).T
    right = vectors[:, half:] @ _codewords(vectors.shape[1] - half).T
    score = (left[:, :, None] + right[:, None, :]).reshape(len(vectors), -1)
    limit = REACH * np.sqrt(2 / vectors.shape[1])
    nearest = np.partition(score, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS, None]
    return score >= np.minimum(limit, nearest)


def _unit(column) -> np.ndarray:
    """Vectors of a list column as rows of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _code(vectors: DataFrame) -> DataFrame:
    """One row per vector and passed filter, with all filters of the vector as bits."""
    def code(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                passed = passed_filters(_unit(part.column("embedding")))
                row, filter_ = np.nonzero(passed)
                bits = pa.array([b.tobytes() for b in np.packbits(passed, axis=1)], pa.binary())
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(row) for c in ("id", "label", "n", "embedding")),
                     bits.take(row), pa.array(filter_.astype(np.int32))],
                    ["id", "label", "n", "embedding", "bits", "filter"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(
        code, f"id long, label {label}, n long, embedding array<double>, bits binary, filter int")


def _count_block(rows: pa.Table) -> pa.Table:
    """Links between two blocks of one filter: how many each vector has, and which join them.

    Two vectors may meet in many filters; they are counted in the first.
    """
    ids, weight = rows.column("id").to_numpy(), rows.column("n").to_numpy()
    block, first, second, filter_ = (rows.column(c).to_numpy() for c in ("block", "i", "j", "filter"))
    bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
    before = np.packbits(np.arange(bits.shape[1] * 8) < filter_[0])
    bits = (bits & before)[:, :int(filter_[0]) // 8 + 1]
    x = _unit(rows.column("embedding"))
    one, two = np.flatnonzero(block == first[0]), np.flatnonzero(block == second[0])
    i, j = np.nonzero(x[one] @ x[two].T >= COSINE)
    i, j = one[i], two[j]
    if first[0] == second[0]:
        i, j = i[i < j], j[i < j]
    new = np.concatenate([~(bits[i[k:k + 100_000]] & bits[j[k:k + 100_000]]).any(axis=1)
                          for k in range(0, max(1, len(i)), 100_000)])
    i, j = i[new], j[new]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i, weight[j])
    np.add.at(links, j, weight[i])
    joined, pairs = np.arange(len(ids)), []
    for k in np.unique(i):
        for group in np.unique(joined[j[i == k]]):
            if group != joined[k]:
                pairs.append((ids[k], ids[group]))
                joined[joined == group] = joined[k]
    some = np.flatnonzero(links)
    return pa.table({"a": pa.array([*ids[some], *(a for a, _ in pairs)], pa.int64()),
                     "b": pa.array([*[None] * len(some), *(b for _, b in pairs)], pa.int64()),
                     "links": pa.array([*links[some], *[0] * len(pairs)], pa.int64())})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector (vec_id, embedding, label).

    Vectors of one label are linked at a cosine of 0.93 or more. Vectors without a
    label, of length zero or with null or non-finite parts have no links. Equal vectors
    are compared once and counted as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label",
                             F.col("embedding").cast("array<double>").alias("embedding"))
    proper = vectors.where(F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0))
    distinct = landed(proper.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")), "vectors")
    bound_batches(vectors.sparkSession)
    coded = _code(distinct)
    blocks = coded.groupBy("label", "filter").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks"))
    own = F.pmod(F.xxhash64("id"), "_blocks")
    met = coded.join(blocks, ["label", "filter"]).withColumn("block", own).withColumn(
        "other", F.explode(F.expr("sequence(0, _blocks - 1)"))).select(
        "id", "n", "embedding", "bits", "label", "filter", "block",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = landed(met.groupBy("label", "filter", "i", "j").applyInArrow(
        _count_block, "a long, b long, links long"), "found")
    groups = components(found.where("b is not null").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    per_text = distinct.join(found.groupBy(F.col("a").alias("id")).agg(
        F.sum("links").alias("links")), "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return vectors.join(per_text, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
