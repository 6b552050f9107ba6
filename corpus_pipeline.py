"""From raw documents to token ids: five stages, each written before the next one starts.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last
return the columns of ``docs``, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.decontamination import without_leaks
from quayline.llm.near_dedup import near_duplicates
from quayline.llm.personal_data import find_personal_data, redacted
from quayline.llm.quality_rules import judge_quality
from quayline.llm.queries import vocabulary
from quayline.llm.sentencepiece_codec import encode_documents
from quayline.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    # The list grows with the corpus, so it is never broadcast.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_personal_data(docs).select("document.*", redacted(F.col("document.text"), "spans").alias("_redacted"))
    return found.withColumns({"text": F.col("_redacted"), "n_chars": F.length("_redacted").cast("long")}).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, parity``: the SentencePiece ids of every text."""
    return encode_documents(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of one folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
