"""Near-duplicate lines across documents: MinHash over character shingles.

Lines are sets of character shingles; one shorter than a shingle is its own. Signatures put similar lines into common
buckets, exact Jaccard similarity confirms them, and of each group of joined lines
only the first, in the document with the smallest id, stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwind.functions.joins import bounded_broadcast
from gridwind.llm.batches import once_per_worker, text_slices, texts_of
from gridwind.llm.linking import components, linked_pairs
from gridwind.llm.near_copies import band_keys, mix, span_hashes_of
from gridwind.llm.storage import bound_batches, landed
from gridwind.llm.word_pieces import code_values

SHINGLE = 8  # characters, a power of two
SIMILARITY = 0.8
# 12 bands of 4 minima: two lines with similarity 0.8 share a band with a
# probability of 0.998.
BANDS, ROWS = 12, 4
# Buckets of lines that one task sorts at once when it looks for shared ones.
RANGE_BUCKETS = 1 << 20
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(
    np.uint32) | np.uint32(1)


@once_per_worker
def _wordy() -> np.ndarray:
    """True for each code point that is a letter or digit."""
    return np.fromiter((chr(code).isalnum() for code in range(0x110000)), bool, 0x110000)


def line_spans(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Characters of all texts, and of every line to compare: document, number, start and end.

    Lines without a letter or digit always stay: brackets, list marks and the like repeat
    for good reasons.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    starts = np.append(0, ends[:-1] + 1)
    first = np.zeros(len(texts), np.int64)
    first[1:] = np.cumsum([t.count("\n") + 1 for t in texts[:-1]])
    line = np.arange(len(starts))
    doc = np.searchsorted(first, line, side="right") - 1
    said = np.logical_or.reduceat(_wordy()[codes], starts)
    return codes, doc[said], (line - first[doc])[said], starts[said], ends[said]


@once_per_worker
def _short_code_values() -> np.ndarray:
    """A mixed 32-bit value per code point."""
    return (code_values() >> np.uint64(32)).astype(np.uint32)


def _stir(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint32(15))) * np.uint32(0x9E3779B1)


def _shingles(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """32-bit shingle hashes of all lines, which ascend, and where each line's begin."""
    value = _short_code_values()[codes]
    every, width = value.copy(), 1
    while width < SHINGLE:  # a hash of twice the width from two neighbouring ones
        every[:-width] = _stir(every[:-width]) + every[width:]
        width *= 2
    short = np.flatnonzero(ends - starts < SHINGLE)
    whole = (ends - starts)[short].astype(np.uint32)
    for k in range(SHINGLE - 1):
        at = starts[short] + k
        inside = at < ends[short]
        whole[inside] = _stir(whole[inside]) + value[at[inside]]
    every[starts[short]] = whole
    every = _stir(every)
    count = np.maximum(ends - starts - SHINGLE + 1, 1)
    step = np.zeros(len(codes) + 1, np.int8)
    step[starts] = 1
    step[starts + count] -= 1
    return every[np.cumsum(step[:-1], dtype=np.int8).view(bool)], np.cumsum(count) - count


def signed_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line number, id (a hash of the line) and buckets of every comparable line."""
    def sign(batches):
        for part in text_slices(batches):
            codes, doc, line, starts, ends = line_spans(texts_of(part))
            if not len(doc):
                continue
            shingles, begin = _shingles(codes, starts, ends)
            signature = np.empty((len(doc), BANDS * ROWS), np.uint32)
            for k, factor in enumerate(_FACTORS):
                signature[:, k] = np.minimum.reduceat(shingles * factor, begin)
            keys = band_keys(signature, BANDS)
            ids = span_hashes_of(code_values()[codes], starts, ends).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(line.astype(np.int32)),
                 pa.array(ids), pa.ListArray.from_arrays(
                     pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                     pa.array(keys.ravel()))], ["doc_id", "line", "id", "buckets"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, line int, id long, buckets array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sorted shingles of the wanted lines (doc_id, line, id), a stored table."""
    def collect(batches):
        for part in text_slices(batches):
            ids, said = [], []
            for text, asked in zip(part.column("text"), part.column("wanted").to_pylist()):
                lines = text.as_py().split("\n")
                ids += [x["id"] for x in asked]
                said += [lines[x["line"]] for x in asked]
            codes, _, _, starts, ends = line_spans(said)
            shingles, begin = _shingles(codes, starts, ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array([np.unique(x).tobytes() for x in np.split(shingles, begin[1:])],
                          pa.binary())], ["id", "units"])

    per_doc = bounded_broadcast(wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "id")).alias("wanted")), wanted.count())
    return docs.select(F.col("doc_id").cast("long"), "text").join(per_doc, "doc_id").select(
        "text", "wanted").mapInArrow(collect, "id long, units binary")


def _shared_buckets(lines: DataFrame) -> DataFrame:
    """Buckets (bucket) that hold several different lines of a stored table (id, buckets).

    Tasks deal sorted runs of buckets to ranges of bucket numbers, instead of a row for
    each bucket of each line. A run names a bucket once, however many lines are in it.
    """
    ranges = lines.count() * BANDS // RANGE_BUCKETS + 1
    bounds = np.array([-2**63 + i * (2**64 // ranges) for i in range(1, ranges)], np.int64)

    def runs(keys: np.ndarray, ids: np.ndarray, shared: np.ndarray):
        order = np.argsort(keys)
        keys, ids, shared = keys[order], ids[order], shared[order]
        new = np.append(True, keys[1:] != keys[:-1])
        shared[1:] |= ~new[1:] & (ids[1:] != ids[:-1])
        heads = np.flatnonzero(new)
        return keys[heads], ids[heads], np.logical_or.reduceat(shared, heads)

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                keys = batch.column("buckets").flatten().to_numpy()
                ids = np.repeat(batch.column("id").to_numpy(), BANDS)
                keys, ids, shared = runs(keys, ids, np.zeros(len(keys), bool))
                at = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(ranges, dtype=np.int32)),
                     *(pa.ListArray.from_arrays(pa.array(at), pa.array(x)) for x in (keys, ids, shared))],
                    ["range", "keys", "ids", "shared"])

    def join(rows: pa.Table) -> pa.Table:
        keys, _, shared = runs(*(rows.column(c).combine_chunks().flatten().to_numpy(
            zero_copy_only=False) for c in ("keys", "ids", "shared")))
        return pa.table({"bucket": keys[shared]})

    return lines.select("id", "buckets").mapInArrow(
        deal, "range int, keys array<long>, ids array<long>, shared array<boolean>").where(
        "size(keys) > 0").groupBy("range").applyInArrow(join, "bucket long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove (doc_id, line): all but the first of each group of similar lines."""
    lines = landed(signed_lines(docs), "lines")
    spot = F.struct("doc_id", "line")
    distinct = lines.groupBy("id").agg(F.min(spot).alias("first"))
    # Copies of a line share its id and buckets, so they meet nobody by themselves.
    every = lines.select(F.explode("buckets").alias("bucket"), "id")
    several = landed(_shared_buckets(lines), "crowded")
    crowded = bounded_broadcast(several, several.count())
    members = landed(every.join(crowded, "bucket", "left_semi").distinct(), "members")
    wanted = distinct.join(members.select("id").distinct(), "id", "left_semi").select("first.*", "id")
    sets = landed(_shingle_sets(docs, landed(wanted, "wanted")), "shingles")
    groups = components(linked_pairs(members, sets, SIMILARITY))
    grouped = lines.select("doc_id", "line", "id").join(groups, "id", "left").select(
        "doc_id", "line", F.coalesce("component", "id").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min(spot).alias("first"), F.count("*").alias("_n"))
    return grouped.join(firsts.where("_n > 1"), "group").where(spot != F.col("first")).select(
        "doc_id", "line")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, with n_removed (int), the number of lines taken out.

    Lines are split at \\n. Lines similar to an earlier one (Jaccard similarity of
    their 8-character shingles of 0.8 or more, also through other lines) go, in
    whatever document they are; lines without a letter or digit stay. A null text stays null,
    other columns are unchanged; a column named n_removed is replaced.
    """
    docs = docs.drop("n_removed")
    names = docs.columns
    repeated = landed(repeated_lines(docs), "repeated")
    # Sending the line numbers to the texts spares a shuffle of all texts while they are few.
    gone = bounded_broadcast(repeated.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("line").alias("_gone")), repeated.count())

    def cut(batches):
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), batch.column("_gone").to_pylist()
            for i, numbers in enumerate(removed):
                if numbers:
                    numbers = set(numbers)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n"))
                                         if n not in numbers)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c)
                       for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(x or ()) for x in removed], pa.int32())],
                [*names, "n_removed"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.join(gone, docs["doc_id"] == gone["_doc"], "left").drop("_doc").mapInArrow(
        cut, f"{kinds}, n_removed int")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)


def keep_new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated lines; those left without any text go.

    Null and empty texts stay, as do all columns, whatever their names; an empty table stays empty.
    """
    plain = [c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)]
    return remove_repeated_lines(docs.toDF(*plain)).where(
        "n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'").select(*plain).toDF(*docs.columns)
