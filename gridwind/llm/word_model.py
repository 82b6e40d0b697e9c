"""An interpolated modified Kneser-Ney model of word pairs that scores texts.

Spark counts every pair of neighbouring words in the training texts. The counts are stored as
arrays sorted by hash, cut into ranges, in the shared folder; workers map these files into memory
and read only the pages they look at. Nothing of the model passes through the driver but its
totals and discounts.

Words are sequences of characters other than ASCII white space, with A-Z in lower case. A
boundary token ends every text and is also what its first word follows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridwind.llm.batches import once_per_worker, text_slices
from gridwind.llm.near_copies import mix, span_hashes_of, text_bytes
from gridwind.llm.storage import bound_batches
from gridwind.session import work_dir

# Words are told apart by 48 bits of their hash: among a hundred million different words, about
# twenty pairs are taken for one.
WORD_BITS = 48
BOUNDARY = np.uint64(0)
COUNTED = 1 << 22  # tokens counted in memory before they are passed on
RANGE_BYTES = 24 << 20  # text whose pairs make up about one file
# What is known of a word: its occurrences, the different words it follows, how often something
# follows it, and how many different words do so once, twice, three, four and more times.
WORD = np.dtype([("word", "<u8"), ("count", "<i8"), ("after", "<u4"), ("followed", "<i8"),
                 *((f"next{k}", "<u4") for k in range(1, 6))])
PAIR = np.dtype([("key", "<u8"), ("count", "<f4")])  # counts over 16 million are rounded to 7 digits


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts and where each text's begin; a null text has the boundary only."""
    data, at = text_bytes(batch)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(word & (edge[:-1] | np.append(True, ~word[:-1])[:len(word)]))
    ends = np.flatnonzero(word & (edge[1:] | np.append(~word[1:], True)[:len(word)])) + 1
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    words = span_hashes_of(table[data], starts, ends) >> np.uint64(64 - WORD_BITS)
    stop = np.searchsorted(starts, at[1:]) + np.arange(len(at) - 1)
    tokens = np.zeros(len(words) + len(stop), np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[stop] = False
    tokens[inner] = np.maximum(words, np.uint64(1))
    tokens[stop] = BOUNDARY
    return tokens, np.append(0, stop[:-1] + 1)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(0x9E3779B97F4A7C15)) + word)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different keys in order, where each is found first, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, order, *values
    return keys[first], order[first], *(np.add.reduceat(v[order], first) for v in values)


def _parts(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Ranges of sorted 64-bit keys that share their first ``bits``, with that number."""
    number = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    found, at = np.unique(number, return_index=True)
    for k, start, stop in zip(found.tolist(), at.tolist(), [*at[1:].tolist(), len(keys)]):
        yield k, slice(start, stop)


def _word_keys(words: np.ndarray) -> np.ndarray:
    return words << np.uint64(64 - WORD_BITS)


def _count_pairs(texts: DataFrame, bits: int) -> DataFrame:
    """Pairs of neighbouring tokens with their counts, packed by range of their keys."""
    def count(batches):
        def packed():
            after = np.concatenate(kept)
            before = np.concatenate([np.append(BOUNDARY, t[:-1]) for t in kept])
            keys, first, n = _sums(_pair_keys(before, after), np.ones(len(after), np.uint32))
            before, after = before[first], after[first]
            for part, some in _parts(keys, bits):
                # Twelve bytes hold both words.
                high = (before[some] >> np.uint64(16)).astype("<u4")
                low = before[some] << np.uint64(48) | after[some]
                yield part, high.tobytes(), low.tobytes(), n[some].astype("<u4").tobytes()

        kept, size = [], 0
        names = ["part", "high", "low", "n"]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]

        def flushed():
            for row in packed():
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)
        for part in text_slices(batches):
            kept.append(tokens_of(part)[0])
            size += len(kept[-1])
            if size >= COUNTED:
                yield from flushed()
                kept, size = [], 0
        if size:
            yield from flushed()

    return texts.select("text").mapInArrow(count, "part int, high binary, low binary, n binary")


def _joined(column, kind: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _save(folder: str, name: str, rows: np.ndarray) -> None:
    """Store an array under its final name only when whole, so a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/{uuid.uuid4().hex}.part"
    with open(draft, "wb") as out:
        rows.tofile(out)
    os.replace(draft, f"{folder}/{name}")


def _store_pairs(rows: pa.Table, folder: str, bits: int) -> pa.Table:
    """Store one range of pairs and return what they say about their words."""
    high, low, n = (_joined(rows.column(c), k) for c, k in (("high", "<u4"), ("low", "<u8"), ("n", "<u4")))
    before = high.astype(np.uint64) << np.uint64(16) | low >> np.uint64(48)
    after = low & np.uint64((1 << 48) - 1)
    keys, first, n = _sums(_pair_keys(before, after), n.astype(np.int64))
    before, after = before[first], after[first]
    pairs = np.empty(len(keys), PAIR)
    pairs["key"], pairs["count"] = keys, n
    _save(folder, f"pairs-{rows.column('part')[0].as_py()}", pairs)
    words = np.zeros(2 * len(keys), WORD)
    one, two = words[:len(keys)], words[len(keys):]
    one["word"], one["count"], one["after"] = after, n, 1
    two["word"], two["followed"] = before, n
    for k in range(1, 6):
        two[f"next{k}"] = np.minimum(n, 5) == k
    words = _merged(words)
    parts = list(_parts(_word_keys(words["word"]), bits))
    return pa.table({"part": pa.array([k for k, _ in parts], pa.int32()),
                     "words": pa.array([words[some].tobytes() for _, some in parts], pa.binary())})


def _merged(words: np.ndarray) -> np.ndarray:
    keys, _, *values = _sums(words["word"], *(words[c] for c in WORD.names[1:]))
    out = np.empty(len(keys), WORD)
    for name, column in zip(WORD.names, (keys, *values)):
        out[name] = column
    return out


def _store_words(rows: pa.Table, folder: str) -> pa.Table:
    """Store one range of words and return its totals."""
    words = _merged(_joined(rows.column("words"), WORD))
    _save(folder, f"words-{rows.column('part')[0].as_py()}", words)
    used = words["count"] > 0
    totals = [used.sum(), words["count"].sum(), words["after"].sum(dtype=np.int64),
              *((words["after"] == k).sum() for k in range(1, 5)), (words["after"] > 4).sum(),
              *(words[f"next{k}"].sum(dtype=np.int64) for k in range(1, 5))]
    return pa.table({f"t{i}": pa.array([int(v)], pa.int64()) for i, v in enumerate(totals)})


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4.

    Where these are too few to tell, half the count is taken off.
    """
    out = [0.0]
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    for k in (1, 2, 3):
        off = k - (k + 1) * share * n[k] / n[k - 1] if n[k - 1] else 0.0
        out.append(off if 0 < off < k else k / 2)
    return np.array(out)


@dataclass
class WordModel:
    """Where the counts are stored, and their totals.

    ``tokens`` and ``words`` are the training tokens and how many of them differ; ``pairs`` is the number of
    different pairs. ``off`` and ``off_after`` are the discounts of pairs and of the numbers of
    words that a word follows, ``left`` what the latter leave to unseen words.
    """

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    off: np.ndarray
    off_after: np.ndarray
    left: float

    def _find(self, kind: str, keys: np.ndarray, wanted: np.ndarray, record: np.dtype) -> np.ndarray:
        """Records of the wanted values, sorted like their ``keys``; zeros where there is none."""
        out = np.zeros(len(wanted), record)
        for part, some in _parts(keys, self.bits):
            stored = _mapped(f"{self.folder}/{kind}-{part}", record)
            if len(stored):
                at = np.minimum(np.searchsorted(stored[record.names[0]], wanted[some]), len(stored) - 1)
                found = stored[at]
                found[found[record.names[0]] != wanted[some]] = 0
                out[some] = found
        return out

    def score(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, add-one score and score of every text of a batch."""
        tokens, starts = tokens_of(batch)
        before = np.append(BOUNDARY, tokens[:-1])  # a text's first word follows a boundary, too
        words, place = np.unique(tokens, return_inverse=True)
        known = self._find("words", _word_keys(words), words, WORD)
        keys, pair = np.unique(_pair_keys(before, tokens), return_inverse=True)
        count = self._find("pairs", keys, keys, PAIR)["count"][pair].astype(np.float64)
        after = known["after"].astype(np.float64)
        alone = (after - self.off_after[np.minimum(known["after"], 3)] + self.left / (self.words + 1)) / max(
            self.pairs, 1)
        context = known[np.append(place[-1:], place[:-1])] if len(place) else known
        followed = np.maximum(context["followed"], 1)
        spare = (context["next1"] * self.off[1] + context["next2"] * self.off[2] + self.off[3] * (
            context["next3"].astype(np.int64) + context["next4"] + context["next5"])) / followed
        spare[context["followed"] == 0] = 1
        chance = (count - self.off[np.minimum(count, 3).astype(int)]) / followed + spare * alone[place]
        plain = np.log10((known["count"] + 1) / (self.tokens + self.words + 1))[place]
        return (np.diff(np.append(starts, len(tokens))),
                np.add.reduceat((known["count"] > 0)[place].astype(np.int64), starts),
                np.add.reduceat(plain, starts), np.add.reduceat(np.log10(chance), starts))


@once_per_worker
def _mapped(path: str, record: np.dtype) -> np.ndarray:
    """A stored array, mapped into memory; empty if nothing fell into its range."""
    return np.memmap(path, record, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, record)


def fit_word_model(texts: DataFrame, folder: str | None = None) -> WordModel:
    """Count the pairs of words in all ``texts`` (text; null counts as empty).

    ``folder`` is a new folder for the model, which must have the same path on all machines; by
    default it lies in the shared work folder.
    """
    spark = texts.sparkSession
    place = urlparse(folder or f"{work_dir(spark)}/gridwind/llm/words-{uuid.uuid4().hex}")
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files of {place.scheme}:// into memory; name a mounted folder")
    bound_batches(spark)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // RANGE_BYTES).bit_length()
    pairs = _count_pairs(texts, bits).groupBy("part").applyInArrow(
        lambda rows: _store_pairs(rows, place.path, bits), "part int, words binary")
    totals = pairs.groupBy("part").applyInArrow(
        lambda rows: _store_words(rows, place.path), ", ".join(f"t{i} long" for i in range(12)))
    words, tokens, different, *n = (v or 0 for v in totals.agg(*(F.sum(c) for c in totals.columns)).first())
    off_after = discounts(n[:4])
    # Without any training text, every word is as likely as an unseen one.
    left = float(off_after[1] * n[0] + off_after[2] * n[1] + off_after[3] * sum(n[2:5])) if different else 1.0
    return WordModel(place.path, bits, tokens, words, different, discounts(n[5:]), off_after, left)


def score_texts(docs: DataFrame, model: WordModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with n_tokens, n_known, base_score and score, one row per document.

    ``score`` is the model's log10 probability of the whole text and its boundary, ``base_score`` that
    of its single words with one added to every count. Null texts count as empty.
    """
    def score(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), *map(pa.array, model.score(part))],
                [*keep, "n_tokens", "n_known", "base_score", "score"])

    bound_batches(docs.sparkSession)
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(
        score, f"{kinds}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the seventh of the documents that the model does not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_word_model(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
