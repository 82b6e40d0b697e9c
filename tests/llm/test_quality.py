import random
import re
from collections import Counter

from gridwind.llm.quality import document_quality, judge_documents, learn_rules, text_statistics

from .tables import ODD_TEXTS, documents


def _expected(text):
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_plain_counting(spark):
    rnd = random.Random(3)
    texts = [*ODD_TEXTS, "a b c d e a b c d e", "a b c d e x a b c d e f g b c d e f"]
    texts += ["".join(rnd.choice(["a", "b", " ", "\n", "\t", "#", "é", " b a ", "\x0b"])
                      for _ in range(rnd.randint(0, 120))) for _ in range(150)]
    rows = {r.doc_id: r for r in text_statistics(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _expected(text)


def test_learned_rules_tell_made_up_junk_from_prose(spark, tmp_path):
    rnd = random.Random(8)
    words = ["some", "plain", "words", "about", "weather", "and", "wind", "over", "land", "sea"]
    texts, poor = [], []
    for i in range(600):
        own = [rnd.choice(words) + rnd.choice(["", "", ","]) for _ in range(rnd.randint(15, 60))]
        poor.append(i % 4 == 0)
        texts.append(" ".join(w.upper() + "!!" if i % 8 else w + "%%#" for w in own) if poor[-1]
                     else " ".join(own).capitalize() + ".")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not p), 0) for i, p in enumerate(poor) if i % 3],
                          "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = document_quality(spark, str(tmp_path)).where("not base_failed").collect()
    held_out = [r for r in rows if r.doc_id % 3 == 0]
    assert sum(r.kept != poor[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_no_rules_without_labels(spark):
    docs = documents(spark, ["one two three four five six seven eight nine ten"])
    none = text_statistics(docs).selectExpr("*", "true as poor").limit(0)
    assert learn_rules(none) == []
    assert [r.kept for r in judge_documents(docs, []).collect()] == [True]
    assert judge_documents(docs.limit(0), []).collect() == []
