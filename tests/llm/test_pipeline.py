"""The whole way from documents to packed sequences, over made-up texts."""

import corpus_pipeline

from .tables import ODD_TEXTS, documents
from .test_language import _texts

CLASHES = ("score", "rejected", "lang_pred", "n_removed", "component_id", "kept", "entity")


def test_stages_keep_what_they_should_and_all_columns(spark, tmp_path):
    texts, langs = _texts(240)
    copy, person = len(texts), len(texts) + 1
    texts += [texts[0], texts[1] + " a.person@mail.example.com", *ODD_TEXTS, "漢字仮名交文章語彙数値 " * 30]
    langs += [langs[0], langs[1], *[None] * (len(ODD_TEXTS) + 1)]
    docs = documents(spark, texts, lang=dict(enumerate(langs)))
    for name in CLASHES:
        docs = docs.selectExpr("*", f"concat('own ', doc_id) as {name}")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, seen, "").checkpoint()
        assert after.columns == docs.columns, name
        assert after.count() == after.select("doc_id").distinct().count()
        assert after.where(" or ".join(f"{c} <> concat('own ', doc_id)" for c in CLASHES)).isEmpty(), name
        seen = after
    left = {r.doc_id: r.text for r in seen.collect()}
    assert len(set(range(240)) & set(left)) >= 238 and copy not in left
    assert not {person + 1, len(texts) - 1} & set(left)  # a null text, and an unknown language
    assert "a.person@mail" not in left.get(person, "")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(left)
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").isEmpty()
