import hashlib
from collections import defaultdict

from gridwind.llm.hash_trees import prove_documents

from .tables import ODD_TEXTS


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _grow(digests):
    """Last digest and each leaf's steps as (left, right), by plain loops."""
    steps = [[] for _ in digests]
    below = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, under = [], []
        for at in range(0, len(digests), 8):
            run = digests[at:at + 8]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            up.append(_h(*run))
            under.append(sum(below[at:at + 8], []))
        digests, below = up, under
    return digests[0], steps


def _expected(rows):
    def leaf(r, text):
        return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)))
    trees = defaultdict(list)
    for r in rows:
        trees[r["lang"]].append((r["doc_id"], leaf(r, r["text"]), leaf(r, r["shown"])))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    grown = {lang: _grow([x[1] for x in sorted(trees[lang])]) for lang in order}
    root, upper = _grow([grown[lang][0] for lang in order])
    out = []
    for lang, above in zip(order, upper):
        for (doc_id, own, shown), steps in zip(sorted(trees[lang]), grown[lang][1]):
            steps = steps + above
            folded = shown
            for left, right in steps:
                folded = _h(left, folded, right)
            out.append((doc_id, own, grown[lang][0], root, _h(*(a + b for a, b in steps)), folded, folded == root))
    return sorted(out)


def _check(spark, rows):
    docs = spark.createDataFrame([tuple(r.values()) for r in rows],
                                 "doc_id long, text string, shown string, lang string, source string, "
                                 "n_chars long, digest string")
    got = sorted(map(tuple, prove_documents(docs, "shown").collect()))
    assert got == _expected(rows)
    return got


def _rows(langs, changed=()):
    return [{"doc_id": i * 7, "text": ODD_TEXTS[i % len(ODD_TEXTS)],
             "shown": "changed" if i in changed else ODD_TEXTS[i % len(ODD_TEXTS)], "lang": lang,
             "source": None if i % 5 == 0 else "src", "n_chars": None if i % 3 == 0 else i, "digest": "clash"}
            for i, lang in enumerate(langs)]


def test_proofs_equal_a_plain_loop(spark):
    # One language with over 64 documents, so deeper than others, and ones with a single document.
    langs = ["aa"] * 131 + [None] * 9 + ["é", "", "top"] + ["b"] * 8 + [f"l{i}" for i in range(12)]
    got = _check(spark, _rows(langs, changed={0, 5, 130, 140, 141, 143, 150}))
    assert sum(not r[-1] for r in got) == 7


def test_few_languages_and_documents(spark):
    for langs in (["aa"], ["aa"] * 8, ["aa"] * 9, ["aa", None]):
        _check(spark, _rows(langs, changed={0}))


def test_repeated_rows_and_an_empty_table(spark):
    rows = _rows(["aa"] * 3) * 5
    got = prove_documents(spark.createDataFrame([tuple(r.values()) for r in rows],
                          "doc_id long, text string, shown string, lang string, source string, "
                          "n_chars long, digest string"))
    assert got.count() == 15 and got.where("verified").count() == 15
    assert prove_documents(spark.createDataFrame([], "doc_id long, text string, lang string, source string, "
                                                 "n_chars long")).collect() == []
