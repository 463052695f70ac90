"""A corpus for training, in five stages: clean, deduplicated, mixed and tokenized.

Each stage takes ``(spark, docs, source_dir)`` and works on all that the one before kept. The
first four return the columns of ``documents``; the last returns token ids. ``run`` writes each
result as Parquet to the shared folder and reads it again, so a lost executor costs no more
than the stage at hand.

A document that a stage cannot judge is kept: NULL and empty texts are neither toxic nor have
passages to remove (they are near-duplicates of each other, and one of them stays). The mix
takes them as often as others of their source. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.llm import bpe, mixing, simhash, substrings, toxicity
from eventstar.session import configure, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    network = toxicity.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, network)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages of 20 words or more stay only where they stand first."""
    left = substrings.remove_repeated_passages(docs, window=20).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources are brought to their target weights by leaving and repeating documents."""
    return mixing.repeat_documents(mixing.mix_sources(docs, weights=(5, 2, 1), most=3.0)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text as it is decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode_texts(docs, ranks).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is read from the shared folder."""
    configure(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
