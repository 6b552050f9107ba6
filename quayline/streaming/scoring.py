"""Continuous delay-risk scoring: requests in, prediction-log rows out.

Scoring is stateless per request, so the stream is a projection of the request
stream joined to the (static, broadcast) supplier scores of the model loaded at
start. The file sink and the checkpoint give exactly-once appends across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.config import configure_session
from quayline.operators.scoring import prediction_digest, prediction_log_rows
from quayline.plans.lake import Streamed, open_lake
from quayline.plans.registry import Registry
from quayline.plans.serving import score_and_explain, split_requests, summarize_log
from quayline.schemas import PREDICTION_LOG_SCHEMA, REQUEST_SCHEMA
from quayline.sources.tables import read_table, source_path, stream_source_path, table_format


def start_scoring_stream(spark: SparkSession, requests_path: str, registry: Registry, log_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring requests stored at ``requests_path`` as they arrive."""
    configure_session(spark)
    model = registry.load()
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(requests_path)
    rows = prediction_log_rows(score_and_explain(requests, model), model.name, F.current_timestamp())
    writer = (
        rows.writeStream.format(table_format(spark))
        .outputMode("append")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"delay_scoring_{abs(hash(log_path)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


MODEL_TABLES = ("model_versions", "model_nodes", "model_supplier_risk")


def run_streaming_delay_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the source folder's requests as a stream until caught up; return the log it wrote.

    New requests are added to the log of earlier runs; a request table or model that was
    replaced starts a new log.
    """
    lake = open_lake(spark, tables_dir)
    requests = stream_source_path(tables_dir, "scoring_requests")
    models = [source_path(tables_dir, name) for name in MODEL_TABLES]
    streamed = lake.streamed(spark, "delay_scoring", growing=[requests], fixed=models)
    query = start_scoring_stream(spark, requests, Registry.from_tables(spark, tables_dir), streamed.table, streamed.checkpoint)
    query.awaitTermination()
    return read_table(spark, streamed.table, PREDICTION_LOG_SCHEMA)


def append_new(rows: DataFrame, to: Streamed) -> str:
    """Append what a stream has gained since the last run; returns the table's path."""
    writer = rows.writeStream.format(table_format(rows.sparkSession)).outputMode("append").trigger(availableNow=True)
    writer.option("path", to.table).option("checkpointLocation", to.checkpoint).start().awaitTermination()
    return to.table


@dataclass(frozen=True)
class PredictionLog:
    """Tables of a log that takes over earlier predictions and gains new ones."""

    taken_over: str
    scored: str
    summaries: str
    rejected: str

    def rows(self, spark: SparkSession) -> DataFrame:
        """Old and new predictions together."""
        old, new = (read_table(spark, path, PREDICTION_LOG_SCHEMA) for path in (self.taken_over, self.scored))
        return old.unionByName(new)


def update_prediction_log(spark: SparkSession, tables_dir: str) -> PredictionLog:
    """Score the waiting requests into the log that begins with ``prediction_log``.

    Each accepted request gives one log row and one sentence, by the row's id; each rejected
    one is stored with its reason. Every table only grows, so running again adds what is new.
    """
    lake = open_lake(spark, tables_dir)
    requests, earlier = (stream_source_path(tables_dir, name) for name in ("scoring_requests", "prediction_log"))
    models = [source_path(tables_dir, name) for name in MODEL_TABLES]
    streamed = lake.streamed(spark, "prediction_log", growing=[requests, earlier], fixed=models)

    taken_over = append_new(spark.readStream.schema(PREDICTION_LOG_SCHEMA).parquet(earlier), streamed.part("taken_over"))
    scored = streamed.part("scored")
    start_scoring_stream(spark, requests, Registry.from_tables(spark, tables_dir), scored.table, scored.checkpoint).awaitTermination()
    new_rows = spark.readStream.format(table_format(spark)).schema(PREDICTION_LOG_SCHEMA).load(scored.table)
    _, refused = split_requests(spark.readStream.schema(REQUEST_SCHEMA).parquet(requests))
    return PredictionLog(taken_over, scored.table, append_new(summarize_log(new_rows), streamed.part("summaries")),
                         append_new(refused, streamed.part("rejected")))


def run_tenant_prediction_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all waiting requests, then report every tenant's predictions, old and new."""
    return prediction_digest(update_prediction_log(spark, tables_dir).rows(spark))
