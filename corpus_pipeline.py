"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that it
keeps; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridwind.llm.language import keep_known_languages
from gridwind.llm.lines import keep_new_lines
from gridwind.llm.near_copies import keep_one_of_each_group
from gridwind.llm.packing import pack_documents
from gridwind.llm.private_data import hide_private_data
from gridwind.llm.storage import landed


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents packed into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("known languages", keep_known_languages),
    ("new lines", keep_new_lines),
    ("one of each group of near copies", keep_one_of_each_group),
    ("no private data", hide_private_data),
    ("packed sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next reads it.

    Null and letterless texts go in the first stage. Further columns may have any names and travel
    with their documents up to the last stage, which returns pieces. An empty table gives no pieces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
