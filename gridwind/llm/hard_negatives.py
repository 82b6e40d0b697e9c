"""Hard negatives for contrastive training, found by summaries of vector segments.

Every vector is stored with the mean and deviation of its segments. Over a segment, the inner
product of two vectors is its length times the product of their means, give or take at most the same
multiple of the product of their deviations. These bounds rule out most rows for an anchor; coarse segments
are tried first, finer ones for what is left, and only then are exact scores computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridwind.llm.storage import bound_batches, landed

SCALE = 256  # components are scored as whole multiples of 1/256
SEGMENTS = (4, 16)  # from coarse to fine
POSITIVES = NEGATIVES = 5
# A negative scores at least this share, in hundredths, of its positive, and at most as much.
HARD = 80
ANCHORS = 1000  # compared with all rows in one pass, on average
ROWS = 1024  # compared at once within a task


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, both times the root of the segment's length."""
    starts = np.unique(np.linspace(0, x.shape[1], segments, endpoint=False).astype(int))
    length = np.diff(np.append(starts, x.shape[1]))
    mean = np.add.reduceat(x, starts, axis=1) / length
    apart = np.add.reduceat((x - np.repeat(mean, length, axis=1)) ** 2, starts, axis=1)
    return mean * np.sqrt(length), np.sqrt(apart)


def _prepared(vectors: DataFrame) -> DataFrame:
    """vec_id, label, size, vector and summary of the rows that take part, as packed doubles."""
    def prepare(batches):
        for batch in batches:
            values = batch.column("embedding")
            sizes = np.diff(values.offsets.to_numpy())
            flat = np.split(np.floor(SCALE * values.flatten().to_numpy(zero_copy_only=False)), np.cumsum(sizes)[:-1])
            short = [np.hstack([part for k in SEGMENTS for part in summaries(x[None], k)]) for x in flat]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(sizes.astype(np.int32)),
                 *(pa.array([x.tobytes() for x in column], pa.binary()) for column in (flat, short))],
                ["vec_id", "label", "size", "vector", "summary"])

    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).mapInArrow(
        prepare, "vec_id long, label long, size int, vector binary, summary binary")


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _bounds(one: np.ndarray, two: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible scores of all pairs of two sets of summaries."""
    widths = [min(k, size) for k in SEGMENTS]
    at, k = 2 * sum(widths[:level]), widths[level]
    middle = one[:, at:at + k] @ two[:, at:at + k].T
    spread = one[:, at + k:at + 2 * k] @ two[:, at + k:at + 2 * k].T
    spread += 1e-9 * (np.abs(middle) + spread) + 0.5  # scores are whole, sums are rounded
    return middle - spread, middle + spread


class _Best:
    """The best rows seen so far for every request: an anchor and the range its scores must lie in."""

    def __init__(self, asked: pa.Table, same: bool, most: int):
        self.same, self.most = same, most
        self.ids, self.labels = (asked.column(c).to_numpy() for c in ("vec_id", "label"))
        self.low, self.high = (asked.column(c).to_numpy() for c in ("low", "high"))
        # Requests of one anchor lie together and share its scores.
        fresh = np.append(True, self.ids[1:] != self.ids[:-1])
        self.first, self.anchor = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        self.vectors, self.short = (_matrix(asked.column(c).take(pa.array(self.first)))
                                    for c in ("vector", "summary"))
        self.request, self.score, self.found = (np.zeros(0, t) for t in (np.int64, np.float64, np.int64))
        self.last = np.full(len(self.ids), -np.inf)  # score and id that a further row must beat
        self.last_id = np.full(len(self.ids), np.iinfo(np.int64).max)

    def see(self, rows: pa.RecordBatch) -> None:
        """Take note of further rows."""
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        vectors, short = _matrix(rows.column("vector")), _matrix(rows.column("summary"))
        least = np.minimum.reduceat(np.maximum(self.low, self.last), self.first)[:, None]
        most = np.maximum.reduceat(self.high, self.first)[:, None]
        own = self.labels[self.first][:, None]
        possible = (own == labels) == self.same
        possible &= self.ids[self.first][:, None] != ids
        a, r = np.arange(len(self.first)), np.arange(len(ids))
        for level in range(len(SEGMENTS)):
            # Only anchors and rows with a possible partner go on.
            some, any_ = possible.any(axis=1), possible.any(axis=0)
            a, r, possible = a[some], r[any_], possible[some][:, any_]
            if not possible.size:
                return
            low, high = _bounds(self.short[a], short[r], level, vectors.shape[1])
            possible &= (high >= least[a]) & (low <= most[a])
        score = np.where(possible, self.vectors[a] @ vectors[r].T, np.nan)
        place = np.full(len(self.first), -1)
        place[a] = np.arange(len(a))
        request = np.flatnonzero(place[self.anchor] >= 0)
        score = score[place[self.anchor[request]]]
        last = self.last[request][:, None]
        i, j = np.nonzero((score >= self.low[request][:, None]) & (score <= self.high[request][:, None]) & (
            (score > last) | (score == last) & (ids[r] < self.last_id[request][:, None])))
        self._keep(request[i], score[i, j], ids[r][j])

    def _keep(self, request: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        request, score, ids = (np.append(old, new) for old, new in (
            (self.request, request), (self.score, score), (self.found, ids)))
        order = np.lexsort((ids, -score, request))
        request, score, ids = request[order], score[order], ids[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        full = rank == self.most - 1
        self.last[request[full]], self.last_id[request[full]] = score[full], ids[full]
        self.request, self.score, self.found = (x[rank < self.most] for x in (request, score, ids))


def _best_rows(rows: DataFrame, asked: pa.Table, same: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each request: anchor_id, place, rank (from 1), id and score.

    ``asked`` has a request per row: an anchor's columns, ``place`` to tell its requests apart, and
    ``low`` and ``high``. ``same`` asks for rows of the anchor's label, else for all others.
    """
    asked = asked.sort_by([("vec_id", "ascending"), ("place", "ascending")])

    def search(batches):
        best = {}
        for size in set(asked.column("size").to_pylist()):
            mine = asked.filter(pa.compute.equal(asked.column("size"), size))
            best[size] = mine, _Best(mine, same, most)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in best.keys() & set(sizes.tolist()):
                alike = batch.filter(pa.array(sizes == size))
                for at in range(0, alike.num_rows, ROWS):
                    best[size][1].see(alike.slice(at, ROWS))
        for mine, seen in best.values():
            request = pa.array(seen.request)
            yield pa.RecordBatch.from_arrays(
                [*(mine.column(c).combine_chunks().take(request) for c in ("vec_id", "place")),
                 pa.array(seen.found), pa.array(seen.score.astype(np.int64))],
                ["anchor_id", "place", "id", "score"])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, "anchor_id long, place long, id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives of the rows (vec_id, embedding, label) for which ``anchor`` is true.

    The score of two rows is the inner product of their components in whole multiples of 1/256,
    exact up to 2**53. An anchor's positives are the 5 other rows of its label with the highest
    scores; a positive's negatives are the 5 best rows of other labels that score at least
    0.8 times as much as it does, and at most as much. Smaller ids win ties.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without a label, or with a null or empty vector or a null or non-finite component take no
    part, and vectors of different lengths are not compared. A repeated row counts as often as it
    occurs, but is an anchor once. Without anchors or negatives there are no rows.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = landed(_prepared(vectors), "vectors")
    anchors = landed(rows.where(anchor).dropDuplicates(["vec_id"]), "anchors")
    blocks = -(-anchors.count() // ANCHORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    found = []
    for number in range(blocks):
        asked = anchors.where(block == number).toArrow()
        n = asked.num_rows
        asked = asked.append_column("place", pa.array(np.zeros(n, np.int64))).append_column(
            "low", pa.array(np.full(n, -np.inf))).append_column("high", pa.array(np.full(n, np.inf)))
        positives = _best_rows(rows, asked, True, POSITIVES).toArrow()
        score = positives.column("score").to_numpy().astype(np.float64)
        who = pa.compute.index_in(positives.column("anchor_id"), asked.column("vec_id"))
        pairs = asked.take(who).drop_columns(["place", "low", "high"]).append_column(
            "place", positives.column("rank").cast(pa.int64())).append_column(
            "low", pa.array(HARD * score / 100)).append_column("high", pa.array(score))
        chosen = spark.createDataFrame(positives.select(["anchor_id", "rank", "id", "score"]).rename_columns(
            ["anchor_id", "place", "positive_id", "positive_score"]))
        found.append(landed(_best_rows(rows, pairs, False, NEGATIVES).join(
            F.broadcast(chosen), ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    none = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                     "positive_score long, negative_score long")
    for part in found:
        none = none.unionByName(part)
    return none
