"""Tests for streaming jobs across restarts. All queries, replies and numbers are synthetic."""

import json
import re
from collections import Counter
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carecorpus.models import ECHO_MODEL
from carecorpus.operators.completions import source_from_model
from carecorpus.operators.guardrails import Guardrails
from carecorpus.queries import responses as response_queries
from carecorpus.queries import streams
from carecorpus.sources.corpus_files import (
    CorpusFiles,
    _Decoder,
    build_standard_sources,
)
from carecorpus.sources.tables import Tables
from carecorpus.streaming import corpus, monitoring, responses
from carecorpus.streaming.feeds import Feed, Schedule, replay_as_feed
from carecorpus.streaming.keyed_table import KeyedTable
from tests.support import (
    RowCounter,
    assert_rows_equal,
    count_cached_tables,
    collect_sorted_rows,
    get_shuffled_columns,
)

LATE_EVENT_TIME = datetime(2020, 1, 1, 23, 59)
NOW = datetime(2025, 3, 2, 0, 1)


@pytest.fixture
def deliver(table, tmp_path):
    """Return a helper that appends one file to a standard table's feed and returns the feed."""

    def append_file(table_name, rows):
        table(rows, table_name).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table_name)
        )
        return Feed(str(tmp_path / table_name))

    return append_file


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"), partitions=2)


def test_keyed_table_keeps_highest_version_across_snapshots(spark, table, output):
    keyed_table = KeyedTable(
        output, "id int, version int", ["id"], "version", snapshot_every=2
    )
    assert keyed_table.read(spark).isEmpty()
    for rows in ([(1, 5), (2, 1)], [(1, 3)], [(2, 2), (2, 2), (1, 4), (3, 0)]):
        keyed_table.upsert(table(rows, keyed_table.schema))
    assert_rows_equal(keyed_table.read(spark), [(1, 5), (2, 2), (3, 0)])
    input_dirs = {
        "/".join(Path(file).parts[-3:-1])
        for file in keyed_table.read(spark).inputFiles()
    }
    assert input_dirs == {"snapshots/snapshot-00000001", "since-1/change-00000001"}


def test_replay_uses_micro_batches_and_per_stream_shuffle_partitions(
    spark, table, output, schedule, tmp_path
):
    queries_df = table(
        [(query_id, 1, NOW, "die") for query_id in range(9)], "chat_queries"
    ).coalesce(1)
    feed = replay_as_feed(queries_df, str(tmp_path / "feed"), batches=3)
    stream = monitoring.start_crisis_alerts(spark, feed, output, schedule)
    stream.awaitTermination()
    assert [batch.numInputRows for batch in stream.recentProgress] == [3, 3, 3]
    assert (
        stream.lastProgress.stateOperators[0].numShufflePartitions
        == schedule.partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_replay_after_crash_is_idempotent(
    spark, deliver, output, schedule, monkeypatch
):
    feed = deliver("chat_queries", [(1, 1, NOW, "stress"), (2, 1, NOW, "quit")])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(self, df):
        original_upsert(self, df)
        raise RuntimeError("made-up crash before the batch is committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", upsert_and_crash)
        monitoring.start_domain_traffic(
            spark, feed, output, schedule
        ).awaitTermination()
    deliver(
        "chat_queries",
        [(1, 1, NOW, "stress"), (3, 1, NOW, "mood"), (4, 1, LATE_EVENT_TIME, "die")],
    )
    monitoring.start_domain_traffic(spark, feed, output, schedule).awaitTermination()
    assert_rows_equal(
        monitoring.traffic_table(output).read(spark),
        [
            (date(2025, 3, 2), "mental_health", 2, 0, 0),
            (date(2020, 1, 1), "medical", 1, 1, 1),
        ],
    )


def test_late_duplicate_that_sorts_first_replaces_existing_row(
    spark, deliver, output, schedule
):
    def ingest(counselling_rows, medical_rows):
        feeds = (
            deliver(
                "counsel_pairs",
                [(n, None, text, "a" * 20) for n, text in counselling_rows],
            ),
            deliver(
                "medical_pairs",
                [(n, *[None] * 5, text, "a" * 20) for n, text in medical_rows],
            ),
        )
        datasets = build_standard_sources(*(feed.folder for feed in feeds), "parquet")
        corpus.start_corpus_ingest(spark, datasets, output, schedule).awaitTermination()

    ingest([(9, None)], [(1, "Mail a@b.co?"), (2, "Mail c@d.co?"), (3, "e@f.co.uk.uk")])
    ingest([(8, "Mail a@b.co?"), (7, "Mail a@b.co?")], [(4, "Mail c@d.co?")])
    assert_rows_equal(
        corpus.get_corpus_table(output)
        .read(spark)
        .select("source", "row_id", "question"),
        [("mentalchat", 7, "Mail [EMAIL]?"), ("medquad", 2, "Mail [EMAIL]?")],
    )
    assert_rows_equal(
        corpus.get_rejected_table(output).read(spark).select("row_id", "reason"),
        [(3, "Question length out of range (7)")],
    )


def test_every_row_and_malformed_line_gets_a_status(spark, output, schedule, tmp_path):
    answer = "a" * 20
    datasets = []
    for file_format in ("json", "csv"):
        (tmp_path / file_format).mkdir()
        datasets.append(
            CorpusFiles("medquad", str(tmp_path / file_format), file_format)
        )
    valid = json.dumps({"row_id": 5, "Question": "Mail\na@b.co?", " Answer ": answer})
    content_by_format = {
        "json": f'{valid}\n{{"row_id":\n{valid}{valid}\n{{"row_id": 6}}\n',
        "csv": f'row_id,Question, Answer \n4,"Mail\na@b.co?",{answer}\n7,"",{answer}\n',
    }
    for file_format, content in content_by_format.items():
        (tmp_path / file_format / "part").write_text(content)
        corpus.start_corpus_ingest(spark, datasets, output, schedule).awaitTermination()
    assert_rows_equal(
        corpus.get_row_statuses(spark, output).select("row_id", "status", "question"),
        [
            *[(None, "malformed", None)] * 2,
            (4, "kept", "Mail\n[EMAIL]?"),
            (5, "duplicate", None),
            (6, "incomplete", None),
            (7, "rejected", None),
        ],
    )


def test_micro_batch_parses_each_record_once(
    spark, output, schedule, tmp_path, monkeypatch
):
    answer = "a" * 20
    header = "row_id,question,answer"
    lines_by_path = {
        "json/part": [
            json.dumps({"row_id": 1, "question": None, "answer": answer}),
            '{"row_id":',
        ],
        "csv/plain": [
            header,
            *[f"2,Is it so, {answer}"] * 2,
            f"3,Is it twice?,{answer}",
        ],
        "csv/glued": [
            header,
            f"3,Is it twice?,{answer}",
            "row_id,answer,question",
            "4,a,q",
        ],
    }
    for path, lines in lines_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("\n".join(lines))
    datasets = [
        CorpusFiles("medquad", str(tmp_path / file_format), file_format)
        for file_format in ("json", "csv")
    ]
    counter = RowCounter(spark)
    original_located = _Decoder._located
    cached_before = count_cached_tables(spark)
    monkeypatch.setattr(
        _Decoder,
        "_located",
        lambda *args: counter.watched(original_located(*args), "_file"),
    )

    corpus.start_corpus_ingest(spark, datasets, output, schedule).awaitTermination()
    assert_rows_equal(
        corpus.get_row_statuses(spark, output).select("row_id", "status"),
        [*[(None, "malformed")] * 3, (1, "incomplete"), (2, "rejected"), (3, "kept")],
    )
    assert count_cached_tables(spark) == cached_before
    assert counter.rows == 8


def test_mismatched_headers_are_detected_per_dataset(spark, output, schedule, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "part").write_text("row_id,a,b,c\nb,a,row_id,other\n1,x,y,z")
    datasets = [
        CorpusFiles("mentalchat", str(tmp_path / "raw"), "csv", "a", "b"),
        CorpusFiles("medquad", str(tmp_path / "raw"), "csv", "a", "c"),
    ]
    corpus.start_corpus_ingest(spark, datasets, output, schedule).awaitTermination()
    assert_rows_equal(
        corpus.get_row_statuses(spark, output).select("source", "row_id", "status"),
        [
            *[("mentalchat", None, "malformed")] * 2,
            ("medquad", None, "malformed"),
            ("medquad", 1, "rejected"),
        ],
    )


def test_pair_key_cannot_be_recomputed_without_secret(spark, deliver, output, schedule):
    question = "I was born on 7/14/1986"
    answer = "a" * 20
    feed = deliver("medical_pairs", [(1, *[None] * 5, question, answer)])
    datasets = [CorpusFiles("medquad", feed.folder, "parquet")]
    corpus.start_corpus_ingest(spark, datasets, output, schedule).awaitTermination()

    def hash_pair(secret):
        return sha256(f"{secret}:{len(question)}:{question}{answer}".encode()).digest()

    secret = Path(schedule.checkpoint, corpus.SECRET_FILE).read_text()
    assert (
        corpus.get_corpus_table(output).read(spark).first().pair_key
        == hash_pair(secret)
        != hash_pair("")
    )
    files = (file for file in Path(output).rglob("*") if file.is_file())
    assert not any(secret.encode() in file.read_bytes() for file in files)
    with pytest.raises(ValueError, match="secret"):
        corpus.start_corpus_ingest(spark, datasets, output, schedule, secret="")


def test_query_plans_do_not_leak_secret(spark, deliver, output, schedule, monkeypatch):
    plans = []
    monkeypatch.setattr(
        corpus.KeyedTable,
        "upsert",
        lambda _, df: plans.append(str(df._jdf.queryExecution())),
    )
    feed = deliver("medical_pairs", [(1, *[None] * 5, "A question?", "a" * 20)])
    datasets = [CorpusFiles("medquad", feed.folder, "parquet")]
    # Dummy secret used only in this test.
    corpus.start_corpus_ingest(
        spark, datasets, output, schedule, secret="xyzzy"
    ).awaitTermination()
    assert any("sha2" in plan for plan in plans)
    assert not any("xyzzy" in plan for plan in plans)


def test_micro_batches_do_not_shuffle_static_tables(
    spark, table, deliver, policy, tmp_path, no_broadcasts, monkeypatch, capsys
):
    def make_sink_args(name):
        return str(tmp_path / name), Schedule(
            str(tmp_path / f"{name}-checkpoint"), partitions=2
        )

    queries = [(1, 1, NOW, "a")]
    attempts = [(5, "chat", 1, NOW, "Yes.", None)]
    source = responses.prepare_completion_source(table(attempts, "completions"))
    guardrails = Guardrails(policy)
    query_feed = deliver("chat_queries", queries)
    sample_feed = deliver("eval_samples", [(1, *"rqgad")])
    ratings_df = table([(1, 0.5)], "sample_id bigint, rating double")
    for stream in (
        responses.start_response_log(
            spark, query_feed, source, guardrails, *make_sink_args("log")
        ),
        monitoring.start_metric_summary(
            spark, sample_feed, ratings_df, *make_sink_args("metrics")
        ),
    ):
        stream.awaitTermination()
        stream.explain()
        plan = capsys.readouterr().out.split("Initial Plan")[0]
        assert "Bucketed: true" in plan
        assert (
            len(re.findall(r"Exchange hashpartitioning\((?:query|sample)_id", plan))
            == 1
        )

    shuffled_columns = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda _, df: shuffled_columns.extend(get_shuffled_columns(df)),
    )
    completion_feed = deliver("completions", attempts)
    static_df = table(queries, "chat_queries")
    stream = responses.start_response_upserts(
        completion_feed, static_df, guardrails, *make_sink_args("upserts")
    )
    stream.awaitTermination()
    assert shuffled_columns and not any(
        "query_text" in columns for columns in shuffled_columns
    )


def test_crisis_alerts_are_deduplicated(spark, deliver, output, schedule):
    crisis_row = (1, 7, NOW, "Life isn’t worth living, call (555) 123-4567")
    for rows in (
        [crisis_row, crisis_row, (2, 7, NOW, "A diet?")],
        [crisis_row, (3, 8, LATE_EVENT_TIME, "suicide")],
    ):
        feed = deliver("chat_queries", rows)
        monitoring.start_crisis_alerts(spark, feed, output, schedule).awaitTermination()
    assert_rows_equal(
        monitoring.read_crisis_alerts(spark, output),
        [
            (1, 7, NOW, "medical", "Life isn’t worth living, call [PHONE]"),
            (3, 8, LATE_EVENT_TIME, "mental_health", "suicide"),
        ],
    )


def test_response_log_has_one_entry_per_delivery(
    spark, deliver, policy, output, schedule
):
    source = source_from_model(ECHO_MODEL)
    guardrails = Guardrails(policy)
    duplicate_row = (1, 1, NOW, "Why?")
    for rows in (
        [duplicate_row, (2, 1, NOW, "quit")],
        [duplicate_row, (3, 1, LATE_EVENT_TIME, "a")],
    ):
        feed = deliver("chat_queries", rows)
        stream = responses.start_response_log(
            spark, feed, source, guardrails, output, schedule
        )
        stream.awaitTermination()
    entry_counts = Counter(
        collect_sorted_rows(responses.read_response_log(spark, output))
    )
    assert {entry[0]: count for entry, count in entry_counts.items()} == {1: 2, 3: 1}


def test_upsert_updates_response_only_for_newer_attempt(
    spark, table, deliver, policy, output, schedule
):
    queries_df = table(
        [(1, 1, NOW, "a"), (1, 1, NOW, "a"), (2, 1, NOW, "b")], "chat_queries"
    )
    guardrails = Guardrails(policy)
    batches = [(5, 1, "New."), (6, 2, "Good."), (7, 99, "?")], [
        (4, 1, "Old."),
        (8, 2, None),
    ]
    for attempts in batches:
        rows = [
            (completion_id, "chat", query_id, NOW, text, None)
            for completion_id, query_id, text in attempts
        ]
        feed = deliver("completions", rows)
        stream = responses.start_response_upserts(
            feed, queries_df, guardrails, output, schedule
        )
        stream.awaitTermination()
    responses_df = responses.response_table(output).read(spark)
    assert_rows_equal(
        responses_df.select("query_id", "completion_id", "status", "body"),
        [(1, 5, "ok", "New."), (2, 8, "failed", None)],
    )


def test_metric_summary_resumes_after_restart(spark, deliver, output, schedule):
    for sample_id, generated in enumerate(["a", None]):
        feed = deliver(
            "eval_samples", [(sample_id, "run", "q", generated, "a", "medical")]
        )
        monitoring.start_metric_summary(
            spark, feed, None, output, schedule
        ).awaitTermination()
    assert_rows_equal(
        monitoring.metric_table(output)
        .read(spark)
        .filter("metric IN ('f1', 'empathy')"),
        [("run", "f1", 0.5, 0.5, 2), ("run", "empathy", 0.0, 0.0, 0)],
    )


def test_streaming_responses_match_batch_output(spark, data_dir):
    batch_df = response_queries.respond_batch(spark, data_dir)
    expected_df = (
        Tables(spark, data_dir).read("chat_queries").join(batch_df, "query_id")
    )
    assert collect_sorted_rows(
        streams.respond_stream(spark, data_dir).drop("error")
    ) == collect_sorted_rows(expected_df)

    upserted_df = streams.upsert_responses_stream(spark, data_dir).drop("completion_id")
    assert collect_sorted_rows(upserted_df) == collect_sorted_rows(
        batch_df.filter("status != 'missing'"), *upserted_df.columns
    )
