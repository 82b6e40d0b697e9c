import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import given, settings, strategies as st

from gridwind.llm.byte_pairs import decode_tokens, encode_texts
from gridwind.llm.word_pieces import WORD_PATTERN, Merges, WordEncoder, read_ranks

from .tables import ODD_TEXTS, documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = read_ranks(RANK_FILE)
LIBRARY = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODER = WordEncoder(Merges(RANKS))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("abrst' \n\t12.,é漢lve"),
                                  st.characters(exclude_categories=["Cs"])), max_size=40),
                max_size=6))
def test_ids_equal_the_tokenizer_librarys(texts):
    ids, at = ENCODER.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [
        LIBRARY.encode_ordinary(t) for t in texts]


def test_long_word_without_spaces():
    text = "".join("tionéing"[i * i % 8] for i in range(30_000))
    assert ENCODER.encode([text])[0].tolist() == LIBRARY.encode_ordinary(text)


def test_round_trip_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = {r.doc_id: r for r in decode_tokens(encode_texts(docs, RANK_FILE), RANK_FILE).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == LIBRARY.encode_ordinary(text or "")


def test_empty_table(spark):
    assert encode_texts(documents(spark, ["x"]).limit(0), RANK_FILE).collect() == []


def test_digests_describe_ids_and_text(spark, tmp_path):
    from gridwind.llm.byte_pairs import token_digests

    documents(spark, ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    for r in token_digests(spark, str(tmp_path)).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        ids = np.array(LIBRARY.encode_ordinary(text), "<u4")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
