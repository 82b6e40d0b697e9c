import random

from gridwind.llm.language import (CentroidModel, fit_centroids, held_out, identify_language,
                                   keep_known_languages, language_predictions)

from .tables import ODD_TEXTS, documents

# Made-up syllables stand for four languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "te"], "bb": ["schr", "ung", "eit", "pf"],
             "cc": ["éa", "oui", "tré", "ç"], "dd": ["θα", "νο", "ρι", "σε"]}


def _texts(n, seed=1):
    rnd = random.Random(seed)
    langs = [rnd.choice(list(SYLLABLES)) for _ in range(n)]
    texts = [" ".join("".join(rnd.choice(SYLLABLES[k]) for _ in range(rnd.randint(1, 3)))
                      for _ in range(rnd.randint(5, 60))) for k in langs]
    return texts, langs


def test_held_out_accuracy(spark, tmp_path):
    texts, langs = _texts(400)
    documents(spark, texts, lang=dict(enumerate(langs))).write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = language_predictions(spark, str(tmp_path)).where("held_out").collect()
    right = sum(r.lang_pred == langs[r.doc_id] for r in rows)
    assert len(rows) > 80 and right >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 and not r.rejected for r in rows)


def test_odd_texts_and_unknown_script(spark):
    texts, langs = _texts(100)
    model = fit_centroids(documents(spark, texts, lang=dict(enumerate(langs))))
    odd = [*ODD_TEXTS, "123 !?", "漢字仮名交文 章語彙数値"]
    rows = {r.doc_id: r for r in identify_language(documents(spark, odd), model).collect()}
    assert len(rows) == len(odd)
    for i, text in enumerate(odd):
        if not any(c.isalpha() for c in text or ""):
            assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0.0, True)
        else:
            assert rows[i].lang_pred in SYLLABLES
    assert rows[len(odd) - 1].rejected


def test_texts_of_a_language_left_out_are_rejected(spark):
    texts, langs = _texts(400)
    rnd = random.Random(2)
    known = documents(spark, texts, lang=dict(enumerate(langs))).where("lang <> 'bb'")
    # One text under a wrong label must not make its language known.
    stray = documents(spark, [" ".join("".join(rnd.choices(SYLLABLES["bb"], k=2)) for _ in range(60))],
                      lang={0: "aa"}).selectExpr("doc_id + 1000 as doc_id", "text", "lang")
    model = fit_centroids(known.select("doc_id", "text", "lang").unionByName(stray))
    new, kinds = [], []
    for words in (8, 60, 1000):
        for kind, parts in (*SYLLABLES.items(), ("letters", [chr(c) for c in range(0x4E00, 0x9000)])):
            new += [" ".join("".join(rnd.choices(parts, k=rnd.randint(1, 3))) for _ in range(words))
                    for _ in range(5)]
            kinds += [kind] * 5
    rows = identify_language(documents(spark, new), model).collect()
    assert len(rows) == len(new)
    assert [r for r in rows if r.rejected != (kinds[r.doc_id] in ("bb", "letters"))] == []


def test_nothing_learned_from_unlabelled_or_empty_tables(spark):
    docs = documents(spark, ["some text", "more text"], lang={0: None, 1: None})
    model = fit_centroids(docs)
    assert isinstance(model, CentroidModel) and not model.languages
    assert {r.lang_pred for r in identify_language(docs, model).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).collect() == []
    assert keep_known_languages(spark, docs.limit(0), "").columns == docs.columns


def test_held_out_third(spark):
    import zlib

    rows = spark.range(200).select("id", held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)
