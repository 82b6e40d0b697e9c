import math
import random
import re
from collections import Counter

import pytest

from gridwind.llm import word_model
from gridwind.llm.word_model import discounts, document_scores, fit_word_model, held_out, score_texts

from .tables import ODD_TEXTS, documents


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class _Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip([None, *_tokens(t)], _tokens(t)))
        self.count = Counter(w for t in texts for w in _tokens(t))
        self.after = Counter(w for _, w in self.pairs)
        self.off = discounts([sum(c == k for c in self.pairs.values()) for k in range(1, 5)])
        self.off_after = discounts([sum(c == k for c in self.after.values()) for k in range(1, 5)])

    def chance(self, before, word):
        n = len(self.pairs)
        rest = sum(self.off_after[min(c, 3)] for c in self.after.values()) / n
        alone = (self.after[word] - self.off_after[min(self.after[word], 3)]) / n + rest / (len(self.count) + 1)
        next_ = {w: c for (b, w), c in self.pairs.items() if b == before}
        if not next_:
            return alone
        c, total = next_.get(word, 0), sum(next_.values())
        return (c - self.off[min(c, 3)]) / total + sum(self.off[min(c, 3)] for c in next_.values()) / total * alone


def _texts(n, seed=5):
    rnd = random.Random(seed)
    pool = ["the", "Wind", "of", "sea", "é", "blows", "漢字", "over", "a"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(pool))]
    return [*ODD_TEXTS, *(rnd.choice([" ", "\n", " \t "]).join(rnd.choices(pool, weights, k=rnd.randint(0, 40)))
                          for _ in range(n))]


def test_scores_equal_a_model_of_dictionaries(spark, tmp_path, monkeypatch):
    texts = _texts(150)
    documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(word_model, "RANGE_BYTES", 5000)  # several files
    monkeypatch.setattr(word_model, "COUNTED", 500)
    got = {r.doc_id: r for r in document_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    plain = _Plain([t for i, t in enumerate(texts) if not got[i].held_out])
    assert 5 < sum(r.held_out for r in got.values()) < 60
    n, v = sum(plain.count.values()), len(plain.count)
    for i, text in enumerate(texts):
        r, tokens = got[i], _tokens(text)
        assert (r.n_tokens, r.train_tokens) == (len(tokens), n)
        assert r.n_known == sum(w in plain.count for w in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((plain.count[w] + 1) / (n + v + 1)) for w in tokens))
        assert r.score == pytest.approx(sum(math.log10(plain.chance(b, w)) for b, w in zip([None, *tokens], tokens)))
    for before in (None, "the", "wind", "w59", "never seen"):
        total = sum(plain.chance(before, w) for w in plain.count) + plain.chance(before, "never seen")
        assert total == pytest.approx(1)


def test_without_training_texts(spark):
    model = fit_word_model(documents(spark, ["a b"]).limit(0))
    rows = score_texts(documents(spark, ["a b", None]), model, keep=("doc_id", "length")).collect()
    assert [(r.n_tokens, r.n_known, r.base_score, r.score, r.length) for r in rows] == [
        (3, 0, 0, 0, "clash"), (1, 0, 0, 0, "clash")]
    assert score_texts(documents(spark, ["a"]).limit(0), model).collect() == []


def test_model_folders_must_be_mounted(spark):
    with pytest.raises(ValueError, match="mounted"):
        fit_word_model(documents(spark, ["a"]), "hdfs://name/folder")


def test_held_out_seventh(spark):
    import zlib

    rows = spark.range(200).select("id", held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 7 == 2) for r in rows)
