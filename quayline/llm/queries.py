"""Ready-made corpus jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.decontamination import find_leaks
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.personal_data import FORMATS, find_personal_data, span_list
from quayline.llm.quality_rules import COUNTS, judge_quality
from quayline.llm.repeated_text import remove_repeats
from quayline.llm.sentencepiece_codec import decode_documents, encode_documents
from quayline.llm.storage import new_folder
from quayline.llm.token_counts import token_counts
from quayline.llm.token_files import token_file_index, write_token_files
from quayline.llm.vector_search import top_inner_products

CONTEXT_TOKENS = 2048  # longest document, in tokens, that fits one training context
END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=3, percent=85)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, and list what the files hold."""
    folder = new_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_file_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed one training context."""
    return token_counts(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), CONTEXT_TOKENS)


def run_sentencepiece_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report parity and the round trip."""
    model = vocabulary("piece_bpe_32k.model")
    docs = documents(spark, tables_dir)
    decoded = decode_documents(encode_documents(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "parity", F.length("decoded").cast("long").alias("n_decoded_chars"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each piece stands."""
    found = find_personal_data(documents(spark, tables_dir), carry=["doc_id"])
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(FORMATS)]
    return found.select("document.doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def _of_kind(number: int):
    return lambda span: span["kind"] == number


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's text, and whether the quality rules keep it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(documents(spark, tables_dir), labels, carry=["doc_id"]).select("document.doc_id", *COUNTS, "base_failed", "kept")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return remove_repeats(documents(spark, tables_dir)).drop("kept")


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or edited."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0, count=5, scale=256)
