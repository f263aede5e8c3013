"""Backfills that replay a stored table through a streaming job and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from carecorpus.constants import PAIR_KEY, TEXT_FIELDS
from carecorpus.operators.guardrails import Guardrails
from carecorpus.queries.scoring import load_stored_ratings
from carecorpus.sources.corpus_files import build_standard_sources
from carecorpus.sources.tables import Tables
from carecorpus.storage import new_work_folder
from carecorpus.streaming import corpus, monitoring, responses
from carecorpus.streaming.feeds import Feed, Schedule, replay_as_feed


class _Backfill:
    """Input tables, feeds, output directory and checkpoint location for one backfill."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = new_work_folder(spark, "backfill")
        self.tables = Tables(spark, data_dir)
        self.output = f"{self._folder}/output"
        num_partitions = spark.sparkContext.defaultParallelism
        self.schedule = Schedule(
            f"{self._folder}/checkpoint", partitions=num_partitions
        )

    def feed(self, table_name: str) -> Feed:
        return replay_as_feed(
            self.tables.read(table_name), f"{self._folder}/feeds/{table_name}"
        )


def respond_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the response log with a response or error for each answerable query received."""
    backfill = _Backfill(spark, data_dir)
    responses.start_response_log(
        spark,
        backfill.feed("chat_queries"),
        responses.prepare_completion_source(backfill.tables.read("completions")),
        Guardrails(backfill.tables.policy()),
        backfill.output,
        backfill.schedule,
    ).awaitTermination()
    return responses.read_response_log(spark, backfill.output)


def upsert_responses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all attempts and retries and return each query's current response after guardrails."""
    backfill = _Backfill(spark, data_dir)
    responses.start_response_upserts(
        backfill.feed("completions"),
        backfill.tables.read("chat_queries"),
        Guardrails(backfill.tables.policy()),
        backfill.output,
        backfill.schedule,
    ).awaitTermination()
    columns = (
        "query_id",
        "completion_id",
        "domain",
        "status",
        "body",
        "notice",
        "safety_applied",
    )
    return responses.response_table(backfill.output).read(spark).select(*columns)


def ingest_corpus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both sources and return the deduplicated, redacted and validated corpus table."""
    backfill = _Backfill(spark, data_dir)
    counsel_feed = backfill.feed("counsel_pairs")
    medical_feed = backfill.feed("medical_pairs")
    sources = build_standard_sources(
        counsel_feed.folder, medical_feed.folder, "parquet"
    )
    corpus.start_corpus_ingest(
        spark,
        sources,
        backfill.output,
        backfill.schedule,
        files_per_batch=medical_feed.files_per_batch,
    ).awaitTermination()
    return (
        corpus.get_corpus_table(backfill.output)
        .read(spark)
        .select(*PAIR_KEY, *TEXT_FIELDS)
    )


def crisis_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per crisis query in the feed, with identifiers redacted from its text."""
    backfill = _Backfill(spark, data_dir)
    feed = backfill.feed("chat_queries")
    monitoring.start_crisis_alerts(
        spark, feed, backfill.output, backfill.schedule
    ).awaitTermination()
    return monitoring.read_crisis_alerts(spark, backfill.output)


def domain_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of total, undecided and crisis queries per day and domain."""
    backfill = _Backfill(spark, data_dir)
    feed = backfill.feed("chat_queries")
    monitoring.start_domain_traffic(
        spark, feed, backfill.output, backfill.schedule
    ).awaitTermination()
    return monitoring.traffic_table(backfill.output).read(spark)


def metric_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's incremental metric summary after all its samples are processed."""
    backfill = _Backfill(spark, data_dir)
    monitoring.start_metric_summary(
        spark,
        backfill.feed("eval_samples"),
        load_stored_ratings(backfill.tables),
        backfill.output,
        backfill.schedule,
    ).awaitTermination()
    return monitoring.metric_table(backfill.output).read(spark)
