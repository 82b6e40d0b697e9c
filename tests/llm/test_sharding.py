from collections import Counter, defaultdict

from gridwind.llm.sharding import assign_shards

from .tables import ODD_TEXTS, documents


def _check(rows, n, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len({r.doc_id for r in rows}) == len(rows) == n
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_even_shards_keep_equal_texts_together(spark):
    texts = [*ODD_TEXTS, *(f"copy {i % 40}" for i in range(160)), *(f"only {i}" for i in range(300)),
             *["very common"] * 230]
    rows = assign_shards(documents(spark, texts), 8).collect()
    _check(rows, len(texts), 8)
    homes = defaultdict(Counter)
    for r in rows:
        homes[texts[r.doc_id]][r.shard] += 1
    assert sum(len(homes[f"copy {i}"]) == 1 for i in range(40)) >= 36
    assert len(homes["very common"]) <= 4


def test_only_copies_and_tiny_tables(spark):
    _check(assign_shards(documents(spark, ["same"] * 50), 8).collect(), 50, 8)
    _check(assign_shards(documents(spark, ["a", None, ""]), 8).collect(), 3, 8)
    assert assign_shards(documents(spark, ["a"]).limit(0), 8).collect() == []


def test_copies_of_every_row_stay_together(spark):
    """When every row has a copy, no place is free: shards have to exchange rows."""
    for size in (2, 3):
        docs = documents(spark, [f"text {i // size}" for i in range(6000)])
        rows = assign_shards(docs, 24).collect()
        shards = {}
        for r in rows:
            shards.setdefault(r.doc_id // size, set()).add(r.shard)
        assert {sum(r.shard == s for r in rows) for s in range(24)} == {250}
        assert sum(len(x) > 1 for x in shards.values()) < 0.05 * len(shards)
