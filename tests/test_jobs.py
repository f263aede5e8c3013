"""End-to-end tests for the batch jobs and the CLI. Rows built here are synthetic."""

import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from carecorpus.cli import main
from carecorpus.models import ECHO_MODEL, Model
from carecorpus.operators.completions import source_from_model
from carecorpus.operators.guardrails import Guardrails
from carecorpus.operators.redaction import RedactionRules
from carecorpus.plans.corpus import CorpusSettings, prepare_corpus
from carecorpus.plans.evaluation import evaluate_model
from carecorpus.plans.training_run import prepare_training_run
from carecorpus.queries import (
    corpus,
    corpus_sql,
    routing,
    scoring,
    training,
    training_sql,
)
from carecorpus.sources.exports import read_export
from carecorpus.sources.record_files import parse_lines
from carecorpus.sources.tables import Tables
from carecorpus.storage import get_shared_folder
from tests.support import (
    RowCounter,
    assert_rows_equal,
    count_cached_tables,
    read_json_lines,
    make_record_line,
    collect_sorted_rows,
    run_sql,
    split_sizes,
)

ANSWER = "It often is, given a few days."


@pytest.fixture
def lines_of(table):
    """Return a factory that builds a DataFrame of parsed lines from (split, line) tuples."""

    def build(rows):
        return parse_lines(
            table([(n, *row) for n, row in enumerate(rows)], "finetune_lines")
        )

    return build


def test_prepare_corpus_writes_all_outputs_without_leaking_pii(
    pairs_of, spark, tmp_path
):
    pairs = pairs_of(
        [("medquad", n, f"Should I call 555-01{n}?", ANSWER) for n in range(10, 20)]
        + [("medquad", 1, "Short?", ANSWER), ("mentalchat", 1, None, ANSWER)]
    )
    settings = CorpusSettings(rules=RedactionRules({"LINE": r"555-\d+", "OPEN": "("}))
    prepared = prepare_corpus(pairs, str(tmp_path), settings=settings, timestamp="noon")
    run_dir = tmp_path / "run-00000001"

    assert Counter(collect_sorted_rows(prepared, "question", "split")) == {
        ("Should I call [LINE]?", split): size
        for split, size in (("train", 8), ("validation", 1), ("test", 1))
    }
    for split in ("train", "validation", "test"):
        exported = read_json_lines(run_dir / "records" / f"split={split}")
        split_row_ids = prepared.filter(f"split = '{split}'").select("row_id")
        assert_rows_equal(split_row_ids, [(record["row_id"],) for record in exported])
    assert read_json_lines(run_dir / "rejected") == [
        {"source": "medquad", "row_id": 1, "reason": "Question length out of range (6)"}
    ]
    (statistics,) = read_json_lines(run_dir / "statistics")
    assert (statistics["total_records"], statistics["unique_questions"]) == (10, 1)
    assert statistics["regex_error_summary"] == {"OPEN": 1}
    assert spark.read.parquet(str(run_dir / "audit")).count() == 10
    assert not any(b"555-01" in file.read_bytes() for file in run_dir.rglob("part-*"))


def test_prepare_corpus_raises_without_valid_patterns(pairs_of, tmp_path):
    settings = CorpusSettings(rules=RedactionRules({"OPEN": "("}))
    with pytest.raises(ValueError, match="None of the identifier patterns"):
        prepare_corpus(pairs_of([]), str(tmp_path), settings=settings)


def test_prepared_corpus_matches_reference_sql(spark, data_dir):
    expected = collect_sorted_rows(run_sql(corpus_sql.PREPARED_PAIRS, data_dir))
    rows = collect_sorted_rows(corpus.prepare_corpus(spark, data_dir))
    assert [row[:4] for row in rows] == expected
    assert Counter((row[4], row[0]) for row in rows) == split_sizes(
        row[0] for row in expected
    )


def test_jsonl_and_csv_exports_round_trip(spark, data_dir):
    pairs = collect_sorted_rows(run_sql(corpus_sql.COMPLETE_PAIRS, data_dir))
    assert_rows_equal(
        corpus.export_finetune_jsonl(spark, data_dir, "noon").drop("split"),
        [
            (s, n, f"Question: {q}\nAnswer: {a}", "noon", len(q), len(a))
            for s, n, q, a in pairs
        ],
    )
    assert_rows_equal(
        corpus.export_split_csv(spark, data_dir).drop("split"),
        [
            (q, a, s)
            for s, _, q, a in pairs
            if 10 <= len(q) <= 12_000 and 20 <= len(a) <= 30_000
        ],
    )


@pytest.mark.parametrize(
    ("export", "file_format"),
    [(corpus.export_split_csv, "csv"), (corpus.export_finetune_jsonl, "jsonl")],
)
def test_second_export_replaces_first(spark, folder_of, tmp_path, export, file_format):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no finished"):
        read_export(spark, output_dir, file_format)
    for question in ("The first question?", ' 😀\r\nAnswer: "Question:" '):
        input_dir = folder_of(
            counsel_pairs=[(1, None, question, ANSWER)], medical_pairs=[]
        )
        export(spark, input_dir, output=output_dir)
    assert_rows_equal(
        read_export(spark, output_dir, file_format),
        [("test", "mentalchat", question, ANSWER)],
    )
    assert read_export(spark, output_dir, file_format, "train").isEmpty()


def test_current_export_contains_only_strictly_redacted_rows(
    spark, folder_of, tmp_path
):
    rows = [(n, None, f"Should I call (555) 123-456{n}?", ANSWER) for n in range(10)]
    input_dir = folder_of(counsel_pairs=rows, medical_pairs=[])
    current_export = corpus.read_current_export(spark, input_dir, str(tmp_path))
    assert Counter(collect_sorted_rows(current_export)) == {
        (file_format, split, "mentalchat", "Should I call [PHONE]?", ANSWER): size
        for file_format in ("csv", "jsonl")
        for split, size in (("train", 8), ("validation", 1), ("test", 1))
    }


def test_republishing_does_not_rescan_sources(spark, folder_of, tmp_path, monkeypatch):
    question = "Should I call (555) 123-4560?"
    complete_rows = [
        *((n, None, question, ANSWER) for n in (1, 1, 2, None)),
        (3, None, "", ""),
    ]
    rows = [*complete_rows, (4, None, None, ANSWER)]
    input_dir = folder_of(counsel_pairs=rows, medical_pairs=[])
    read_counter = RowCounter(spark)
    original_pairs = Tables.pairs
    cached_before = count_cached_tables(spark)
    monkeypatch.setattr(
        Tables,
        "pairs",
        lambda tables: read_counter.watched(original_pairs(tables), "row_id"),
    )

    current_export = corpus.read_current_export(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(current_export, "format", "question") == [
        (file_format, "Should I call [PHONE]?") for file_format in ("csv", "jsonl")
    ]
    expected_counts = {
        "loaded": 6,
        "incomplete": 1,
        "duplicate": 3,
        "rejected": 1,
        "kept": 1,
    }
    for run in ("run-00000001", "run-00000002"):
        assert {"source": "all", **expected_counts} in read_json_lines(
            tmp_path / run / "counts"
        )
        assert [
            record["row_id"] for record in read_json_lines(tmp_path / run / "records")
        ] == [1]
    assert read_counter.rows == len(rows) + len(complete_rows)
    assert count_cached_tables(spark) == cached_before


def test_row_numbering_leaves_no_raw_text_on_disk(spark, data_dir, tmp_path):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    question = "I was born on 7/14/1986."
    record = {
        "input": question,
        "output": ANSWER,
        "question": f"{question}?",
        "answer": ANSWER,
    }
    raw_path = tmp_path / "raw.jsonl"
    output_dir = tmp_path / "output"
    raw_path.write_text(json.dumps(record))
    main(
        f"prepare-corpus --number-rows --format=json --counselling={raw_path} --medical={raw_path}"
        f" --policy={data_dir}/policy_texts.parquet --output={output_dir}".split()
    )

    assert (
        read_export(spark, str(output_dir), "csv")
        .filter("question LIKE '%[DATE]%'")
        .count()
        == 2
    )
    for file in {
        *shared_dir.rglob("part-*"),
        *output_dir.rglob("part-*"),
    } - existing_files:
        is_parquet = file.suffix == ".parquet"
        content = (
            pq.ParquetFile(file).read().to_pylist() if is_parquet else file.read_text()
        )
        assert "7/14/1986" not in str(content)


def test_training_run_matches_individual_steps(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    result = prepare_training_run(
        tables.lines(), tables.policy(), str(tmp_path), ["somewhere"]
    )
    training_set = training.build_training_set(spark, data_dir, cap=None)
    columns = "line_id", "chosen", "position", "text", "input_ids", "labels"
    assert collect_sorted_rows(
        result.filter("usable AND split != 'test'"), *columns
    ) == collect_sorted_rows(training_set, *columns)
    predictions = routing.train_router(spark, data_dir)
    assert_rows_equal(
        result.filter("confidence IS NOT NULL").select(predictions.columns),
        collect_sorted_rows(predictions),
    )
    assert result.count() == routing.routing_examples(spark, data_dir).count()

    (report,) = read_json_lines(tmp_path / "run-00000001" / "report")
    accuracy = (
        result.filter("split = 'test'")
        .selectExpr("avg(int(label = predicted_label))")
        .first()
    )
    assert report["router"]["test"]["accuracy"] == pytest.approx(accuracy[0])
    assert report["total_train"] == result.filter("position IS NOT NULL").count()
    assert report["inputs"] == ["somewhere"]


def test_router_evaluation_domains_mostly_match_sources(spark, data_dir):
    rows = scoring.evaluate_with_router(spark, data_dir).collect()
    assert len(rows) == scoring.first_test_samples(spark, data_dir).count()
    domain_matches = [
        (row.domain == "mental_health") == (row.source == "mentalchat") for row in rows
    ]
    assert sum(domain_matches) >= 0.8 * len(rows)
    for row in rows:
        assert (
            row.response.startswith(row.body)
            if row.success
            else row.f1 == row.bleu == 0
        )
        assert (row.empathy is not None) == (
            row.success and row.domain == "mental_health"
        )


def test_stores_judge_reply_or_error_for_each_prompt(spark, folder_of):
    samples = [("ok", "mental_health"), ("BREAK", "mental_health"), ("ok", "medical")]
    rows = [
        (n, "run", "q", text, "a", domain) for n, (text, domain) in enumerate(samples)
    ]
    judge = Model(
        lambda: lambda prompts: [str(1 // ("BREAK" not in text)) for text in prompts]
    )
    replies = scoring.generate_judge_replies(spark, folder_of(eval_samples=rows), judge)
    assert_rows_equal(
        replies.selectExpr("sample_id", "reply", "left(error, 17)"),
        [(0, "1", None), (1, None, "ZeroDivisionError")],
    )


def test_training_set_matches_individual_steps(spark, data_dir):
    training_set = training.build_training_set(spark, data_dir)
    with_guidance = run_sql(training_sql.APPEND_GUIDANCE, data_dir)
    assert collect_sorted_rows(training_set, "line_id", "body") == collect_sorted_rows(
        with_guidance, "line_id", "guided_answer"
    )
    openers = training.add_style_prefix(spark, data_dir)
    assert collect_sorted_rows(
        training_set, "line_id", "opener"
    ) == collect_sorted_rows(openers, "line_id", "opener")
    train = training_set.filter("split = 'train'")
    balanced = training.balance_domains(spark, data_dir)
    assert collect_sorted_rows(train, "line_id", "chosen") == collect_sorted_rows(
        balanced, "line_id", "chosen"
    )


def test_row_counts_reconcile_across_pipeline(spark, data_dir):
    pairs = collect_sorted_rows(run_sql(corpus_sql.PREPARED_PAIRS, data_dir))
    rows = training.sources_to_training_set(spark, data_dir).collect()
    assert {(r.split, r.source): r.exported for r in rows} == split_sizes(
        p[0] for p in pairs
    )
    quota = min(row.usable for row in rows if row.split == "train")
    for row in rows:
        assert row.exported == row.loaded >= row.usable > 0
        assert (
            row.tokenized
            == {"train": quota, "validation": row.usable, "test": 0}[row.split]
        )


def test_evaluates_first_samples_up_to_limit(lines_of, policy, tmp_path):
    lines = lines_of(
        [("test", '{"text": "no marker", "source": "s"}'), ("test", "")]
        + [
            ("test", make_record_line(text, "Not advice.", "s"))
            for text in ("fail", "", "c", "d")
        ]
    )
    model = Model(
        lambda: lambda prompts: [
            None if "fail" in p else "Not advice." for p in prompts
        ]
    )
    job_args = lines, source_from_model(model), Guardrails(policy), str(tmp_path)
    summary = evaluate_model(*job_args, limit=3, review_size=2).summary

    assert_rows_equal(
        summary.select("f1_mean", "f1_count", "failed", "medical"), [(2 / 3, 3, 1, 2)]
    )
    run_dir = tmp_path / "run-00000001"
    (review_sample,) = read_json_lines(run_dir / "manual_review")
    assert (
        review_sample["sample_index"],
        review_sample["empathy"],
        review_sample["f1"],
    ) == (1, None, 1.0)
    assert {line["status"] for line in read_json_lines(run_dir / "skipped")} == {
        "unanswered",
        "blank",
    }


def test_empathy_scoring_uses_judge_with_phrase_fallback(lines_of, policy, tmp_path):
    def rate_empathy(prompts):
        return [
            {"Q: mood": " 0.9", "Q: ptsd": "high"}[prompt[:7]] for prompt in prompts
        ]

    lines = lines_of(
        [
            ("test", make_record_line(text, "a", "s"))
            for text in ("mood", "ptsd", "panic")
        ]
    )
    job_args = lines, source_from_model(ECHO_MODEL), Guardrails(policy), str(tmp_path)
    summary = evaluate_model(*job_args, judge=Model(lambda: rate_empathy)).summary
    assert_rows_equal(
        summary.select("empathy_mean", "empathy_count"), [((0.9 + 0.3 + 0.3) / 3, 3)]
    )


def test_cli_runs_pipeline_end_to_end(spark, data_root, tmp_path, capsys):
    def get_table_path(name):
        return str(data_root / "sf0.001" / f"{name}.parquet")

    def run_cli(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags, f"--output={tmp_path / command.split()[0]}"])

    policy_opts = {"policy": get_table_path("policy_texts")}
    source_opts = {
        "counselling": get_table_path("counsel_pairs"),
        "medical": get_table_path("medical_pairs"),
    }
    record_opts = {"records": tmp_path / "prepare-corpus"}
    router_opts = {"router": tmp_path / "train-router"}
    chat_opts = {
        "queries": get_table_path("chat_queries"),
        "completions": get_table_path("completions"),
    }
    run_cli(
        "prepare-corpus --strict",
        **source_opts,
        **policy_opts,
        gazetteer=get_table_path("gazetteer"),
    )
    run_cli("train-router", **record_opts)
    run_cli("respond", **chat_opts, **policy_opts, **router_opts)
    run_cli(
        "evaluate",
        **record_opts,
        **policy_opts,
        **router_opts,
        model="carecorpus.models:load_echo_model",
        limit=5,
    )

    assert "bleu_mean" in capsys.readouterr().out
    assert (
        read_json_lines(tmp_path / "evaluate" / "run-00000001" / "summary")[0][
            "bleu_count"
        ]
        == 5
    )
    log = spark.read.parquet(str(tmp_path / "respond" / "run-00000001" / "log"))
    assert log.select("confidence").distinct().count() > 2
