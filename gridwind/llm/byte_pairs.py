"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

Each distinct word of a task's texts is turned into ids once: starting from
its single bytes, the neighbouring pair with the lowest rank is merged until no
pair has a rank. The rank table is a constant shipped with the task.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridwind.llm.batches import text_slices, texts_of
from gridwind.llm.storage import bound_batches
from gridwind.llm.word_pieces import Merges, read_ranks, worker_encoder

def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: its key and ``token_ids``.

    ``token_ids`` is binary, the ids as little-endian unsigned 32-bit integers,
    the form token files use. A null text counts as empty and has no ids; other
    columns of ``docs`` are ignored. No special tokens are added, and their
    spelling inside a text is ordinary text.
    """
    merges = Merges(read_ranks(rank_file))

    def encode(batches):
        encoder = worker_encoder(merges)
        for part in text_slices(batches, text):
            ids, at = encoder.encode(texts_of(part, text))
            out = [ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(out, pa.binary())], [key, "token_ids"])

    bound_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, token_ids binary")


def decode_tokens(tokens: DataFrame, rank_file: str, keep: tuple[str, ...] = ("doc_id",),
                  ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for.

    The bytes of the ids are concatenated; a cut inside a character stays as it
    is, so the column is binary. Null ids give empty bytes.
    """
    ranks = read_ranks(rank_file)
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    def decode(batches):
        get = pieces.__getitem__
        for batch in batches:
            column = batch.column(ids)
            out = [b"".join(map(get, np.frombuffer(x.as_py() or b"", "<u4").tolist()))
                   for x in column]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), column, pa.array(out, pa.binary())],
                [*keep, ids, "decoded"])

    kinds = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in keep)
    return tokens.select(*keep, ids).mapInArrow(
        decode, f"{kinds}, `{ids}` binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count with digests of its ids and of the decoded text.

    Equal digests of a text and its decoding show that nothing was lost.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_tokens(encode_texts(docs, rank_file), rank_file)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
