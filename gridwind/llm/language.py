"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of letter n-grams, normalised to length one. Each
language is described by a few clustered centroids, since its texts differ in
style. A text takes the language of the centroid with the highest cosine, and is
rejected when even that one is too far away. How far is learned from the labelled texts
and their beginnings, since short texts lie farther from any centroid than long ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridwind.llm.batches import once_per_worker, text_slices, texts_of
from gridwind.llm.storage import bound_batches

DIMENSIONS = 4096  # n-grams are hashed to this many features
UNKNOWN = "und"
# Labelled texts also count cut to so many characters when limits are learned.
BEGINNINGS = (12, 25, 50, 100, 200, 400, 800)
# A text is rejected when its cosine is under this share of what 95% of the labelled texts
# of its language and richness reach, as texts from other sources differ more.
SLACK = 0.4


@once_per_worker
def _letters() -> np.ndarray:
    """Each code point in lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed letter 1- to 3-grams, one row per text; other characters end words."""
    letters = _letters()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(out, texts):
        code = letters[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
        code = code[np.append(True, (code[1:] | code[:-1]) != 0)]  # one gap between words
        if len(code) < 3:
            continue
        key = code * np.uint32(0x9E3779B1)
        two = (key[:-1] ^ (code[1:] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
        three = (two[:-1] ^ (code[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
        for grams in (key[code > 0], two, three[code[1:-1] > 0]):
            row += np.bincount(grams >> np.uint32(20), minlength=DIMENSIONS)
    return out


@dataclass
class CentroidModel:
    """Centroids with their languages; ``weights`` are the features' IDF.

    ``limits`` holds for each language the least cosine of its texts (second row) by
    their number of different n-grams (first row).
    """

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: dict[str, np.ndarray] = field(default_factory=dict)

    def vectors(self, texts: list[str]) -> np.ndarray:
        x = np.log1p(ngram_counts(texts)) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid, and the least cosine of texts like these.

        Texts without letters get ``und`` and 0.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        x = self.vectors(texts)
        cosine = x @ self.centroids.T
        best = cosine.argmax(axis=1)
        there = x.any(axis=1)
        score = np.where(there, np.clip(cosine[np.arange(len(x)), best], 0, 1), 0)
        names = [self.languages[i] if t else UNKNOWN for i, t in zip(best, there)]
        least = [np.interp(n, *self.limits[name]) if name in self.limits else 0.0
                 for name, n in zip(names, (x > 0).sum(axis=1))]
        return names, score.astype(np.float64), np.array(least, np.float64)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: the centroids, and the summed vectors behind each.

    Starts lie far apart, but not at the farthest tenth of the vectors, which may be stray texts in
    another language. Centroids with under 2% of the vectors are no style of the language
    either; they are given up and their vectors join the nearest of the others.
    """
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[(x @ centers.T).max(axis=1).argsort()[len(x) // 10]]])
    for left in range(rounds, -1, -1):
        own = (x @ centers.T).argmax(axis=1)
        if left == 1:
            sizes = np.bincount(own, minlength=len(centers))
            centers = centers[sizes * 50 >= len(x)]
            own = (x @ centers.T).argmax(axis=1)
        sums = np.stack([x[own == i].sum(axis=0) if (own == i).any() else c
                         for i, c in enumerate(centers)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers, sums


def fit_centroids(labelled: DataFrame, per_language: int = 400, clusters: int = 3) -> CentroidModel:
    """Fit centroids to labelled texts (doc_id, text, lang).

    At most about ``per_language`` texts of each language, chosen by a hash of
    their ids, are used; rarer languages use all. Rows with a null text or
    language are ignored; without labelled rows the model knows no language.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return CentroidModel(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS)), [])
    share = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items())
                           for x in (lang, min(1.0, per_language / n))))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = usable.where(spot < share[F.col("lang")]).select("lang", "doc_id", "text")

    def count(batches):
        for part in text_slices(batches):
            x = np.minimum(ngram_counts(texts_of(part)), 65535).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), part.column("doc_id"),
                 pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "doc_id", "counts"])

    rows = chosen.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        count, "lang string, doc_id long, counts binary").toArrow().sort_by(
        [("lang", "ascending"), ("doc_id", "ascending")])
    languages = np.array(rows.column("lang").to_pylist(), object)
    if not len(languages):
        return CentroidModel(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS)), [])
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<u2").reshape(
        len(languages), DIMENSIONS)
    weights = (1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))).astype(np.float32)
    centroids, sums, names = [], [], []
    for language in sorted(set(languages)):  # one at a time, as floats take twice the memory
        x = np.log1p(counts[languages == language].astype(np.float32)) * weights
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
        own, behind = _cluster(x, clusters)
        centroids.append(own)
        sums.append(behind)
        names += [language] * len(own)
    model = CentroidModel(weights, np.vstack(centroids).astype(np.float32), names)
    model.limits = _learn_limits(chosen, model, np.vstack(sums))
    return model


def _learn_limits(labelled: DataFrame, model: CentroidModel, sums: np.ndarray) -> dict[str, np.ndarray]:
    """Least cosines by language and number of different n-grams.

    Every text is compared as if the model had not seen it: its own vector is taken out of
    ``sums``, the unscaled centroids, first.
    """
    names = np.array(model.languages, object)

    def compare(batches):
        for part in text_slices(batches):
            out = []
            for language, text in zip(part.column("lang").to_pylist(), texts_of(part)):
                x = model.vectors([text, *(text[:n] for n in BEGINNINGS if n < len(text))])
                own = np.flatnonzero(names == language)
                home = own[(model.centroids[own] @ x[0]).argmax()]
                rest = sums[home] - x[0]
                size = np.linalg.norm(rest)
                cosine = x @ model.centroids.T
                cosine[:, home] = x @ rest / size if size > 1e-3 else 0
                out += [(language, int(n), float(c)) for n, c in zip(
                    (x > 0).sum(axis=1), cosine.max(axis=1)) if n]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else ([], [], []),
                                                (pa.string(), pa.int32(), pa.float64()))],
                ["lang", "n", "cosine"])

    seen = labelled.select("lang", "text").mapInArrow(
        compare, "lang string, n int, cosine double").toArrow()
    language = np.array(seen.column("lang").to_pylist(), object)
    n, cosine = seen.column("n").to_numpy(), seen.column("cosine").to_numpy()
    limits = {}
    for name in set(language):
        own = np.flatnonzero(language == name)
        own = own[np.lexsort((cosine[own], n[own]))]
        alike = np.array_split(own, max(1, len(own) // 100))
        limits[name] = np.array([[np.median(n[i]) for i in alike],
                                 [SLACK * np.quantile(cosine[i], 0.05) for i in alike]])
    return limits


def identify_language(docs: DataFrame, model: CentroidModel, max_distance: float | None = None,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with lang_pred, score and rejected, one row per document.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its cosine;
    a null text or one without a letter gets ``und`` and 0. ``rejected`` marks those
    and texts farther from every centroid than the labelled texts of that language are,
    such as texts in a language that the model does not know. ``max_distance``, if given,
    is the limit of the distance (1 - cosine) instead. Only the text is looked at.
    """
    columns = [*dict.fromkeys((*keep, "text"))]

    def predict(batches):
        for part in text_slices(batches):
            languages, score, least = [], [], []
            for at in range(0, part.num_rows, 256):
                found, cosine, limit = model.nearest(texts_of(part.slice(at, 256)))
                languages += found
                score += cosine.tolist()
                least += limit.tolist() if max_distance is None else [1 - max_distance] * len(limit)
            rejected = [x == UNKNOWN or s < m for x, s, m in zip(languages, score, least)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(languages, pa.string()),
                 pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                [*keep, "lang_pred", "score", "rejected"])

    bound_batches(docs.sparkSession)
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*columns).mapInArrow(
        predict, f"{kinds}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_centroids(docs.where(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    Null and letterless texts go. Columns may have any names; an empty table stays empty.
    """
    model = fit_centroids(docs.where(~held_out()))
    plain = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    found = identify_language(docs.toDF(*plain), model, keep=tuple(plain))
    return found.where("not rejected").select(*plain).toDF(*docs.columns)
