"""Jobs over the text, chat and vector tables of a folder, with their production settings.

Each takes ``(spark, source_dir)``, works on its whole table and returns one row for each
document, turn or match, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstar.llm import bpe, exact, language, mixing, quality, resampling, simhash, substrings, token_files, toxicity, vectors
from eventstar.session import configure, new_run_dir, shared_dir

MIX_WEIGHTS, MIX_MOST = (5, 2, 1), 3.0
END_OF_TEXT = 2


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, source_dir, "documents"), shingle_words=4, max_bits=4)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    encoded = bpe.encode_texts(_read(spark, source_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth embedding."""
    return vectors.top_inner_products(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(_read(spark, source_dir, "documents"), MIX_WEIGHTS, MIX_MOST)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words that stand earlier are gone."""
    left = substrings.remove_repeated_passages(_read(spark, source_dir, "documents"), window=20)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to compressed binary files, and read them back as checksums."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as source:
        tokenizer = source.read()
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, source_dir, "documents"), tokenizer, folder, END_OF_TEXT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    found = language.predict_language(docs, language.fit(docs, _tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return found.select("doc_id", (~language.in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labelled ones."""
    configure(spark)
    docs = _read(spark, source_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, _read(spark, source_dir, "labels")))
    return scored.select("doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is good enough to keep."""
    docs = _read(spark, source_dir, "documents")
    judged = quality.judge_quality(docs, quality.fit(docs, _read(spark, source_dir, "labels")))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each text stays, and how many rows have that text."""
    docs = _read(spark, source_dir, "documents")
    shared_dir(spark)
    digests = docs.select("doc_id", exact.text_digest(F.col("text")).alias("text_sha256")).checkpoint()
    return exact.find_equal_digests(digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to use words as the benchmark texts do."""
    return resampling.resample(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"),
                               percent=10, fewest_words=20, seed=2024, longest=1, buckets=10_000)
