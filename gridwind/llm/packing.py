"""Best-two-fit packing of tokenised documents into sequences of fixed length.

Piece lengths are whole numbers up to the sequence length, so the number of
pieces of each length says everything that packing needs to know. The packing
is planned on these counts, whose number does not grow with the corpus: fill a
sequence greedily with the longest pieces that fit, then replace its shortest
piece with two waiting pieces that fill the gap more tightly, and repeat that
filling for as long as pieces of these lengths last. Pieces are then numbered
within their length and take the places planned for their numbers.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridwind.llm.batches import text_slices, texts_of
from gridwind.llm.storage import bound_batches, landed
from gridwind.llm.word_pieces import Merges, read_ranks, worker_encoder

# Pieces of one length numbered by one task.
NUMBERED_TOGETHER = 20_000


def cut_documents(docs: DataFrame, rank_file: str, max_tokens: int, end_id: int) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids: doc_id, piece, start, length, ids.

    A document is the ids of its text followed by ``end_id``; a null text counts
    as empty, so its document is the end id alone. Only longer documents are cut;
    their first piece takes what is left over, all others are full. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    merges = Merges(read_ranks(rank_file))

    def cut(batches):
        encoder = worker_encoder(merges)
        end = np.array([end_id], "<u4")
        for part in text_slices(batches):
            ids, at = encoder.encode(texts_of(part))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:]):
                own = np.concatenate([ids[a:b], end])
                first = (len(own) - 1) % max_tokens + 1
                cuts = [0, *range(first, len(own) + 1, max_tokens)]
                rows += [(doc, k, s, e - s, own[s:e].tobytes())
                         for k, (s, e) in enumerate(zip(cuts[:-1], cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Fillings of a sequence of ``size`` and how often each is used, from piece counts."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        filling, gap, waiting = [], size, left.copy()
        while gap:
            fits = np.flatnonzero(waiting[:gap + 1])
            if not len(fits):
                break
            take = min(int(gap // fits[-1]), int(waiting[fits[-1]]))
            filling += [int(fits[-1])] * take
            waiting[fits[-1]] -= take
            gap -= int(fits[-1]) * take
        if gap:
            pair = _tighter_pair(waiting, filling[-1], gap + filling[-1])
            if pair:
                filling[-1:] = pair
        times = min(int(left[x]) // n for x, n in Counter(filling).items())
        for x in filling:
            left[x] -= times
        plan.append((filling, times))
    return plan


def _tighter_pair(waiting: np.ndarray, alone: int, room: int) -> list[int] | None:
    """Two waiting pieces that fill ``room`` best, if they hold more than ``alone``."""
    there = np.flatnonzero(waiting[:room])
    if not len(there):
        return None
    longest = np.zeros(room + 1, np.int64)
    longest[there] = there
    longest = np.maximum.accumulate(longest)
    other = longest[np.minimum(there, room - there)]
    same = (other == there) & (waiting[there] < 2)
    other[same] = longest[there[same] - 1]
    total = np.where(other > 0, there + other, 0)
    best = int(total.argmax())
    return [int(there[best]), int(other[best])] if total[best] > alone else None


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length.

    ``pieces`` is read three times, so pass a stored table. Lengths run from 1 to
    ``max_tokens``. The same pieces are always packed alike.
    """
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    starts, base, offset = [], [], []
    used: Counter = Counter()
    sequences = 0
    for filling, times in plan_sequences(counts, max_tokens):
        at = 0
        for length in filling:
            starts.append(length << 44 | used[length])
            base.append(sequences)
            offset.append(at)
            used[length] += times
            at += length
        sequences += times
    order = np.argsort(np.array(starts, np.int64))
    starts, base, offset = (np.array(x, np.int64)[order] for x in (starts, base, offset))

    # Number the pieces of each length in groups, each starting after those before it.
    groups = 1 + max(counts.values(), default=0) // NUMBERED_TOGETHER
    grouped = pieces.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    before = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", (F.sum("_n").over(Window.partitionBy("length").orderBy("_group"))
                             - F.col("_n")).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_rank", F.row_number().over(within) - 1).join(
        before, ["length", "_group"]).select(
        *pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank"))

    def place(batches):
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            key = batch.column("length").to_numpy() << 44 | rank
            slot = np.searchsorted(starts, key, side="right") - 1
            keep = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep),
                 pa.array(base[slot] + key - starts[slot]), pa.array(offset[slot])],
                [*keep, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, rank_file: str, max_tokens: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pack whole documents: one row per piece with its ids' checksum and its place.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. The ids
    themselves follow from ``cut_documents`` by doc_id and piece; carrying only
    their checksum keeps the packing free of text-sized shuffles. An empty table
    gives no rows.
    """
    pieces = cut_documents(docs, rank_file, max_tokens, end_id).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(landed(pieces, "pieces"), max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                             "byte_bpe_50k.tiktoken"))
