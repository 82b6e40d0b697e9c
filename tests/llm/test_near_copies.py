import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from gridwind.llm.linking import components
from gridwind.llm.near_copies import (dart_signatures, keep_one_of_each_group, mix, near_copies)

from .tables import ODD_TEXTS, documents


def _shingles(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _groups(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(2)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = ["".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(rnd.randint(3, 150))]
        texts.append(" ".join(words))
        for _ in range(rnd.randint(0, 6)):
            changed = list(words)
            for _ in range(rnd.randint(0, 4)):
                changed[rnd.randrange(len(changed))] = "zz"
            texts.append("  ".join(changed))
    sets = [_shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b]
             and sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values())]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_copies(docs).collect()}
    want = _groups(len(texts), links)
    assert [rows[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_agreement_of_signatures_estimates_weighted_similarity():
    a = np.arange(1, 301, dtype=np.uint64)
    b = np.arange(101, 401, dtype=np.uint64)
    units = mix(np.concatenate([a, b]))
    x, y = dart_signatures(units, np.array([0, 300, 600]), 4000)
    assert abs((x == y).mean() - 0.5) < 0.04


def test_empty_table(spark):
    assert near_copies(documents(spark, ["x"]).limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(4)
    chain = [(i, i + 1) for i in range(40)]
    star = [(50, i) for i in range(51, 90)]
    loose = [tuple(sorted(rnd.sample(range(100, 160), 2))) for _ in range(40)]
    links = chain + star + loose
    rnd.shuffle(links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups(160, links)
    assert got == {i: want[i] for link in links for i in link}
