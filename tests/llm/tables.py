"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünïcode 漢字 \U0001F600 don't  we'll\tgo\n 12 3,4!",
             "same words again", "same words again", "x" * 5000, "word " * 4000,
             " mixed　spaces \r\n end "]


def documents(spark, texts, **columns):
    """Documents with the usual columns and one more whose name the operators use themselves."""
    rows = [(i, t, columns.get("lang", {}).get(i, "en"), "src0", len(t or ""), "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, length string")
