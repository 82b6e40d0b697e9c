"""Near-duplicate documents by DartMinHash over weighted word shingles.

A document is a weighted set: its five-word shingles with their numbers of
occurrences. Darts are thrown at every unit of weight, at times that depend only
on the shingle and the unit; each dart hits one coordinate of the signature, and
the earliest dart of each coordinate is kept. Two documents agree in a coordinate
with a probability equal to their weighted Jaccard similarity. Only darts up to a
time at which all coordinates are likely to be hit need to be looked at, so the
work per document hardly depends on the length of the signature.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwind.llm.batches import once_per_worker, text_slices
from gridwind.llm.linking import components, linked_pairs
from gridwind.llm.storage import bound_batches, landed

WORDS = 5
SIMILARITY = 0.8
# 20 bands of 4 coordinates: two documents with similarity 0.8 share a band with
# a probability of 0.99997.
BANDS, ROWS = 20, 4


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@once_per_worker
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    odd = 0xD6E8FEB86659FD93
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (odd, pow(odd, -1, 1 << 64)))


def span_hashes_of(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values, from prefix sums over all of them."""
    power, inverse = _powers(max(16, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts (one more entry)."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    sizes = np.array([len(memoryview(t.as_buffer())) if t.is_valid else 0 for t in texts], np.int64)
    at = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), at


def shingle_units(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Units of weight of all documents, and where each document's start (one more entry).

    Words end at ASCII white space. The n-th occurrence of a shingle in a document
    is a unit of its own, so counts act as weights. A document of fewer than
    five words has one shingle of all its words, one without words has none.
    """
    data, at = text_bytes(batch, column)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    start = ~blank
    start[1:] &= blank[:-1] | first[1:-1]
    starts = np.flatnonzero(start)
    stop = np.append(blank, True)
    stop |= first
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    word = span_hashes_of(table[data], starts, ends)
    # Words of each document, and its number of shingles.
    from_ = np.searchsorted(starts, at)
    words = np.diff(from_)
    count = np.where(words >= WORDS, words - WORDS + 1, np.minimum(words, 1))
    units_at = np.zeros(len(count) + 1, np.int64)
    np.cumsum(count, out=units_at[1:])
    doc = np.repeat(np.arange(len(count)), count)
    i = from_[doc] + np.arange(units_at[-1]) - units_at[doc]
    shingle = np.zeros(len(i), np.uint64)
    for k in range(WORDS):
        inside = i + k < from_[doc + 1]
        shingle = mix(shingle * np.uint64(31) + np.where(
            inside, word[np.minimum(i + k, len(word) - 1)] if len(word) else 0, np.uint64(k)))
    # Number repeated shingles of a document.
    order = np.lexsort((shingle, doc))
    same = (shingle[order][1:] == shingle[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    run = np.arange(len(order))
    fresh = np.append(True, ~same)[:len(order)]
    nth = run - np.maximum.accumulate(np.where(fresh, run, 0))
    units = mix(shingle[order] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return units, units_at


def dart_signatures(units: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Signature of each document, one row of ``size`` numbers; 0 for empty documents."""
    weight = np.diff(at)
    out = np.full((len(weight), size), np.iinfo(np.int64).max)
    waiting = np.flatnonzero(weight)
    until = np.zeros(len(weight))
    until[waiting] = (np.log(size) + 3) / weight[waiting]
    while len(waiting):
        doc = np.repeat(waiting, weight[waiting])
        start = np.cumsum(weight[waiting]) - weight[waiting]
        seed = units[np.arange(len(doc)) - np.repeat(start - at[waiting], weight[waiting])]
        time = np.zeros(len(doc))
        while len(doc):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log((seed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
                                 + 2.0 ** -54) / size
            near = time <= until[doc]
            doc, seed, time = doc[near], seed[near], time[near]
            dart = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            # Earlier darts compare lower; the last bits tell darts apart.
            value = (time.view(np.int64) & ~np.int64(0xFFFFFF)) | (
                dart >> np.uint64(40)).astype(np.int64)
            np.minimum.at(out, (doc, (dart % np.uint64(size)).astype(np.int64)), value)
        waiting = waiting[(out[waiting] == np.iinfo(np.int64).max).any(axis=1)]
        until[waiting] *= 2
    out[weight == 0] = 0
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One bucket number per band of coordinates."""
    parts = signature.astype(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key * np.uint64(31) + parts[:, :, k])
    return key.astype(np.int64)


def document_signatures(docs: DataFrame) -> DataFrame:
    """doc_id, ``content`` (equal for equal weighted sets) and the buckets of each document."""
    def sign(batches):
        for part in text_slices(batches):
            units, at = shingle_units(part)
            keys = band_keys(dart_signatures(units, at, BANDS * ROWS), BANDS)
            own = [units[a:b] for a, b in zip(at[:-1], at[1:])]
            full = np.diff(at) > 0
            content = [hashlib.md5(np.sort(u).tobytes()).digest() if len(u) else None for u in own]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(content, pa.binary()),
                 pa.array([k.tolist() if f else [] for k, f in zip(keys, full)],
                          pa.list_(pa.int64()))], ["doc_id", "content", "buckets"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, content binary, buckets array<long>")


def _unit_sets(docs: DataFrame) -> DataFrame:
    """Sorted units of each document as binary, cut to 32 bits each."""
    def collect(batches):
        for part in text_slices(batches):
            units, at = shingle_units(part)
            units = (units >> np.uint64(32)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([np.unique(units[a:b]).tobytes() for a, b in
                                                  zip(at[:-1], at[1:])], pa.binary())],
                ["id", "units"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collect, "id long, units binary")


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of every document: doc_id, component_id, kept.

    Documents are linked when the weighted Jaccard similarity of their five-word
    shingles is 0.8 or more; a group is everything joined by links, numbered by
    its smallest doc_id, which is the document to keep. Documents without words,
    null texts included, are in no group and kept.
    """
    signed = landed(document_signatures(docs), "signatures")
    firsts = landed(signed.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first")), "firsts")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = distinct.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("id"))
    several = members.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    members = landed(members.join(several.select("bucket"), "bucket", "left_semi"), "members")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = landed(_unit_sets(docs.join(wanted, "doc_id", "left_semi")), "units")
    groups = components(linked_pairs(members, sets, SIMILARITY))
    return signed.select("doc_id", "content").join(firsts, "content", "left").join(
        groups.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with one left of each group of near copies."""
    kept = near_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
