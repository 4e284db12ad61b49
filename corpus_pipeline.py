"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before kept, and the folder of
the input tables.  What it returns is stored as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flashgrid.llm import byte_bpe, decontaminate, language_id, minhash, secret_scan
from flashgrid.session import job_folder
from flashgrid.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach; texts without words go."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return minhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Workers that ran the stages before still hold their memory.
    return docs.select("doc_id", byte_bpe.encode(spark, ranks, known=250_000).alias("ids"))


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is stored in a new folder."""
    docs, folder = read_table(spark, root, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
