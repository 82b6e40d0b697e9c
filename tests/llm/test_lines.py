import random
from itertools import combinations

from gridwind.llm.lines import keep_new_lines, remove_repeated_lines

from .tables import ODD_TEXTS, documents
from .test_near_copies import _groups


def test_kept_lines_equal_all_pairs(spark):
    rnd = random.Random(7)
    pool = ["".join(rnd.choice("abcdefghij ") for _ in range(rnd.randint(5, 90))) for _ in range(30)]
    texts = list(ODD_TEXTS)
    for _ in range(40):
        lines = []
        for _ in range(rnd.randint(1, 6)):
            line = list(rnd.choice(pool))
            for _ in range(rnd.randint(0, 2)):
                line[rnd.randrange(len(line))] = "é"
            lines.append("".join(line))
        texts.append("\n".join(lines))
    spots = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n"))
             if any(c.isalnum() for c in x)]
    sets = [{x[k:k + 8] for k in range(max(1, len(x) - 7))} for _, _, x in spots]
    links = [(a, b) for a, b in combinations(range(len(spots)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    first = _groups(len(spots), links)
    gone = {spots[i][:2] for i in range(len(spots)) if first[i] != i}
    assert len(gone) > 30
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = text and "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone)
        assert rows[i].text == want
        assert rows[i].n_removed == sum(d == i for d, _ in gone)
        assert rows[i].length == "clash"


def test_documents_that_lose_everything_go(spark):
    docs = documents(spark, ["this line stands in two documents", "this line stands in two documents",
                             "", None])
    kept = keep_new_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert keep_new_lines(spark, docs.limit(0), "").collect() == []


def test_short_lines_are_compared_and_marks_stay(spark):
    docs = documents(spark, ["Les.\n}\n今日は風が強い。", "Les.\n}\n今日は風が強い。\nLe", "}\n-\n}", "Les."])
    rows = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert rows == {0: ("Les.\n}\n今日は風が強い。", 0), 1: ("}\nLe", 2), 2: ("}\n-\n}", 0), 3: ("", 1)}
