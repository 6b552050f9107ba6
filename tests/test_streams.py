"""Streaming queries equal their batch forms and survive restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from quayline.operators.events import decode_events
from quayline.plans import serving
from quayline.plans.cleaning import read_silver, refresh_silver
from quayline.plans.lake import Lake, silver_from_tables
from quayline.plans.registry import Registry
from quayline.schemas import BRONZE_SCHEMA
from quayline.sources.tables import FORMAT_CONF, read_table, source_path
from quayline.sources.topic import TopicSource, read_messages
from quayline.streaming.bronze import start_bronze_ingest
from quayline.streaming.scoring import start_scoring_stream
from tests.conftest import tables


def _as_text(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return df.select(F.to_json(F.struct(*cols)).alias("r"))


def _same(a, b, drop=()):
    a, b = _as_text(a, drop), _as_text(b, drop)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_stream_equals_batch_across_restart(spark):
    scratch = tempfile.mkdtemp(prefix="quayline-stream-")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    messages = read_messages(spark, TopicSource.from_tables(tables("odd")))
    first, second = messages.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(inbox, "part-a"))
    source = TopicSource(path=os.path.join(inbox, "*"))
    bronze, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "checkpoint")
    start_bronze_ingest(spark, source, bronze, checkpoint).awaitTermination()
    assert read_table(spark, bronze, BRONZE_SCHEMA).count() == first.count()
    # A restart with nothing new adds nothing; new files add exactly their rows.
    start_bronze_ingest(spark, source, bronze, checkpoint).awaitTermination()
    assert read_table(spark, bronze, BRONZE_SCHEMA).count() == first.count()
    second.write.parquet(os.path.join(inbox, "part-b"))
    start_bronze_ingest(spark, source, bronze, checkpoint).awaitTermination()
    assert _same(read_table(spark, bronze, BRONZE_SCHEMA), decode_events(messages))


def test_scoring_stream_equals_batch_service(spark):
    folder = tables("odd")
    scratch = tempfile.mkdtemp(prefix="quayline-scoring-")
    registry = Registry.from_tables(spark, folder)
    streamed = os.path.join(scratch, "log")
    query = start_scoring_stream(spark, source_path(folder, "scoring_requests") + "*", registry, streamed,
                                 os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    query = start_scoring_stream(spark, source_path(folder, "scoring_requests") + "*", registry, streamed,
                                 os.path.join(scratch, "checkpoint"))
    query.awaitTermination()
    batch = serving.run_scoring(spark, serving.read_requests(spark, folder), registry, os.path.join(scratch, "batch"))
    assert _same(spark.read.parquet(streamed), batch.logged, drop=("id", "created_at"))


def test_scoring_service_logs_one_row_per_accepted_request(spark):
    folder = tables("sf0.01")
    requests = serving.read_requests(spark, folder)
    accepted = serving.accepted_requests(requests).count()
    scratch = tempfile.mkdtemp(prefix="quayline-service-")
    run = serving.run_scoring(spark, requests, Registry.from_tables(spark, folder), os.path.join(scratch, "log"))
    logged = run.logged
    assert logged.count() == accepted == run.rows_logged
    assert logged.select("id").distinct().count() == accepted
    stored = spark.read.parquet(os.path.join(scratch, "log"))
    assert _same(stored, logged)
    assert run.rejected.count() + accepted == requests.count()
    sentences = run.summaries.join(logged.select(F.col("id").alias("prediction_id"), "explanation"), "prediction_id").collect()
    assert len(sentences) == run.summaries.count() == accepted
    assert all(f"{row.explanation[row.top_feature] + 0.0:+.4f}" in row.explanation_summary for row in sentences)
    tenant = logged.where("tenant_id is not null").first()["tenant_id"]
    history = serving.logged_history(spark, os.path.join(scratch, "log"), tenant)
    assert history.count() == min(50, logged.where(F.col("tenant_id") == tenant).count())
    assert serving.logged_history(spark, os.path.join(scratch, "log"), None).count() == 0


def test_silver_from_the_stream_in_another_table_format(spark):
    """Everything is stored as ORC here, the one other format that Spark brings along."""
    folder = tables("odd")
    expected = silver_from_tables(spark, folder)
    lake = Lake(tempfile.mkdtemp(prefix="quayline-orc-"))
    spark.conf.set(FORMAT_CONF, "orc")
    try:
        source = TopicSource(path=source_path(folder, "erp_messages") + "*")
        start_bronze_ingest(spark, source, lake.table("streamed"), lake.table("checkpoint")).awaitTermination()
        run = refresh_silver(spark, read_table(spark, lake.table("streamed"), BRONZE_SCHEMA), lake)
        assert run.silver_written == expected.count()
        assert _same(read_silver(spark, lake), expected)
        assert spark.read.orc(lake.dead_letter).count() == run.dead_letters_written
    finally:
        spark.conf.unset(FORMAT_CONF)


def test_logged_values_equal_score_and_explanation(spark):
    folder = tables("odd")
    scratch = tempfile.mkdtemp(prefix="quayline-service-")
    run = serving.run_scoring(spark, serving.read_requests(spark, folder), Registry.from_tables(spark, folder),
                              os.path.join(scratch, "log"))
    logged = run.logged.select(
        "tenant_id", "user_id", F.col("input_payload.supplier").alias("supplier"),
        F.col("input_payload.amount_usd").alias("amount_usd"), F.col("prediction_value").alias("p"),
        "is_high_risk", F.col("explanation")["supplier_risk_score"].alias("a"), F.col("explanation")["amount_usd"].alias("b"),
    )
    scored = serving.run_score_delay_risk(spark, folder)
    explained = serving.run_explain_predictions(spark, folder)
    joined = scored.join(explained.drop("supplier", "amount_usd"), "request_id").select(
        "tenant_id", "user_id", "supplier", "amount_usd", F.col("delay_probability").alias("p"), "is_high_risk",
        F.col("shap_supplier_risk_score").alias("a"), F.col("shap_amount_usd").alias("b"),
    ).dropDuplicates()
    # request ids repeat for resubmissions: compare distinct value rows both ways
    assert _same(logged.dropDuplicates(), joined)
