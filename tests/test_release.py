"""Tests for releasing a corpus and resuming failed runs. All rows and identifiers are synthetic."""

import csv
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from carecorpus.cli import main
from carecorpus.frames import derive
from carecorpus.operators.cleaning import LengthBounds
from carecorpus.operators.ledger import trace_duplicates
from carecorpus.operators.redaction import RedactionRules
from carecorpus.plans import corpus
from carecorpus.plans.corpus import CorpusJob, CorpusSettings, prepare_corpus
from carecorpus.plans.release import release_corpus
from carecorpus.protected_names import TERM, InlineProtectedNames, ProtectedNamesTable
from carecorpus.sources.corpus_files import _Decoder, build_standard_sources
from carecorpus.sources.exports import publish_export, read_export
from carecorpus.sources.record_files import read_record_files
from carecorpus.sources.sinks import Run, new_run
from carecorpus.stages import Inputs, StageCache
from carecorpus.storage import EXPORT_DIR, get_shared_folder
from tests.support import (
    RowCounter,
    assert_rows_equal,
    count_cached_tables,
    read_json_lines,
    get_physical_plan,
    collect_sorted_rows,
)

ANSWER = "It often is: give it a few days."
SETTINGS = CorpusSettings(rules=RedactionRules({"LINE": r"555-\d+"}))
COUNT_COLUMNS = "loaded", "incomplete", "duplicate", "rejected", "kept"


@pytest.fixture
def datasets(tmp_path):
    unique_rows = "".join(
        f"{n},Is {n} days of rest enough?,{ANSWER}\n" for n in range(10, 18)
    )
    files = {
        "counselling/a": f"row_id,input,output\n7,Can I call 555-0101?,{ANSWER}\n8,,{ANSWER}\n",
        "counselling/b": f"Output,Input,row_id\r\n{ANSWER},555-010101010101,9\r\n",
        "medical/a": f"row_id,question,answer\n1,Can I call 555-0101?,{ANSWER}\n{unique_rows}",
        "medical/b": f"answer,row_id,question\r\n{ANSWER},2,555-010101010101\r\n"
        f"{ANSWER},3,Can I call 555-0102?\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    return build_standard_sources(
        str(tmp_path / "counselling"), str(tmp_path / "medical"), "csv"
    )


@pytest.fixture
def redactions(monkeypatch):
    """Spy on `plan_redactions` and return a list with one entry per call."""
    calls, original = [], corpus.plan_redactions
    monkeypatch.setattr(
        corpus, "plan_redactions", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def run_with_export_failure(job):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "write_csv", lambda *_: 1 / 0)
        job()


def read_counts_by_source(run_dir):
    return {
        row["source"]: tuple(map(row.get, COUNT_COLUMNS))
        for row in read_json_lines(run_dir / "counts")
    }


def read_published_questions(export_dir):
    files = export_dir.glob("csv/split=*/*.csv")
    return [
        row["question"]
        for file in files
        for row in csv.DictReader(file.open(newline=""))
    ]


def test_release_resumes_reconciles_row_counts_and_publishes_to_stable_path(
    spark, datasets, redactions, tmp_path
):
    output = tmp_path / "out"
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    run_with_export_failure(
        lambda: release_corpus(spark, datasets, str(output), None, SETTINGS)
    )
    assert not (output / "current").exists()
    ledger = release_corpus(spark, datasets, str(output), None, SETTINGS)
    assert len(redactions) == 1

    kept_values = ("kept", None, None, None, "Can I call [LINE]?")
    nulls = (None,) * 2
    expected = [
        ("mentalchat", 7, *kept_values),
        ("mentalchat", 8, "incomplete", *nulls, *nulls),
        ("mentalchat", 9, "rejected", *nulls, "Question length out of range (6)", None),
        ("medquad", 1, "duplicate", "mentalchat", 7, *nulls),
        ("medquad", 2, "duplicate", "mentalchat", 9, *nulls),
        ("medquad", 3, *kept_values),
    ]
    assert_rows_equal(ledger.filter("row_id < 10").drop("answer", "split"), expected)
    split_counts = Counter(split for (split,) in collect_sorted_rows(ledger, "split"))
    assert split_counts == {"train": 8, "validation": 1, "test": 1, None: 4}
    assert read_counts_by_source(output / "run-00000002") == {
        "mentalchat": (3, 1, 0, 1, 1),
        "medquad": (11, 0, 2, 0, 9),
        "all": (14, 1, 2, 1, 10),
    }
    questions = [
        question for (question,) in collect_sorted_rows(ledger, "question") if question
    ]
    assert sorted(read_published_questions(output / "current")) == questions
    for file in {*shared_dir.rglob("part-*"), *output.rglob("part-*")} - existing_files:
        is_parquet = file.suffix == ".parquet"
        content = (
            pq.ParquetFile(file).read().to_pylist() if is_parquet else file.read_text()
        )
        assert "555-01" not in str(content) and "digest" not in str(content)

    late_arriving_csv = f"question,answer,row_id\nOne more question?,{ANSWER},99"
    (tmp_path / "medical" / "c").write_text(late_arriving_csv)
    release_corpus(spark, datasets, str(output), None, SETTINGS)
    assert len(redactions) == 2
    assert sorted(read_published_questions(output / "current")) == [
        *questions,
        "One more question?",
    ]
    assert (
        sorted(read_published_questions(output / "run-00000002" / "export"))
        == questions
    )
    assert len(read_json_lines(output / "current" / "records")) == 11
    assert read_record_files(spark, str(output)).count() == 11


def test_release_parses_each_record_once(spark, tmp_path, monkeypatch):
    files = {
        "counselling": ["row_id,input,output"],
        "medical": [
            "row_id,question,answer",
            *(f"{n},Can I call 555-0101?,{ANSWER}" for n in (1, 2)),
            "3,,",
            '4,"",""',
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    datasets = build_standard_sources(*(str(tmp_path / name) for name in files), "csv")
    counter = RowCounter(spark)
    original = _Decoder._located
    cached_before = count_cached_tables(spark)
    monkeypatch.setattr(
        _Decoder, "_located", lambda *args: counter.watched(original(*args), "_0")
    )

    ledger = release_corpus(spark, datasets, str(tmp_path / "out"), None, SETTINGS)
    assert collect_sorted_rows(
        ledger, "row_id", "status", "first_row_id", "reason", "question"
    ) == [
        (1, "kept", None, None, "Can I call [LINE]?"),
        (2, "duplicate", 1, None, None),
        (3, "incomplete", None, None, None),
        (4, "rejected", None, "Question length out of range (0)", None),
    ]
    assert counter.rows == 4
    assert count_cached_tables(spark) == cached_before


def test_prepare_corpus_resumes_and_reports_counts(pairs_of, redactions, tmp_path):
    pairs = pairs_of([("medquad", n, "Can I call 555-0101?", ANSWER) for n in (1, 2)])
    job_args = (
        pairs,
        str(tmp_path),
        None,
        SETTINGS,
        "noon",
        Inputs(choices=["two rows"]),
    )
    run_with_export_failure(lambda: prepare_corpus(*job_args))
    assert collect_sorted_rows(prepare_corpus(*job_args), "row_id", "question") == [
        (1, "Can I call [LINE]?")
    ]
    assert len(redactions) == 1
    assert read_counts_by_source(tmp_path / "run-00000002") == {
        "mentalchat": (0, 0, 0, 0, 0),
        "medquad": (2, 0, 1, 0, 1),
        "all": (2, 0, 1, 0, 1),
    }


def test_stage_cache_is_reused_only_when_dependencies_are_unchanged(
    spark, table, tmp_path
):
    source = tmp_path / "source"
    source.write_text("first")
    inputs = Inputs([str(source)], ["tagger 1"])

    def get_cache_dir(inputs=inputs, **overrides):
        return CorpusJob.start(
            spark, "out", replace(SETTINGS, **overrides), inputs
        ).stages.folder

    def get_cache_dir_for_term(term):
        names = ProtectedNamesTable.of(
            table([(TERM, term)], "kind string, content string")
        )
        return get_cache_dir(rules=replace(SETTINGS.rules, protected=names))

    cache_dirs = [
        get_cache_dir(),
        get_cache_dir_for_term("a"),
        get_cache_dir_for_term("b"),
        get_cache_dir(None),
        get_cache_dir(None),
        get_cache_dir(Inputs([str(source)], ["tagger 2"])),
        get_cache_dir(rules=replace(SETTINGS.rules, cover_every_match=True)),
        get_cache_dir(
            rules=replace(SETTINGS.rules, protected=InlineProtectedNames(("a",)))
        ),
        get_cache_dir(bounds=LengthBounds((1, 2))),
        get_cache_dir(sources=("medquad", "mentalchat")),
    ]
    assert [
        get_cache_dir(seed=7, by_question=True),
        get_cache_dir_for_term("a"),
    ] == cache_dirs[:2]
    source.write_text("other")
    assert len({*cache_dirs, get_cache_dir()}) == len(cache_dirs) + 1


def test_incomplete_stage_is_recomputed(spark, tmp_path):
    stages = StageCache(spark, str(tmp_path))
    spark.range(1).write.parquet(str(tmp_path / "numbers" / "attempt-00000001"))
    assert stages.table("numbers", lambda: spark.range(3)).count() == 3
    assert stages.table("numbers", lambda: 1 / 0).count() == 3


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("row_id,question\n", "no field 'answer'"),
        ("row_id,question,answer\n3,q,a", "row 3 more"),
    ],
)
def test_release_fails_on_invalid_input_file(
    spark, datasets, tmp_path, content, complaint
):
    (tmp_path / "medical" / "c").write_text(content)
    cached_before = count_cached_tables(spark)
    for _attempt in range(2):
        with pytest.raises(ValueError, match=complaint):
            release_corpus(spark, datasets, str(tmp_path / "out"))
    assert count_cached_tables(spark) == cached_before


def test_publish_creates_all_splits_and_does_not_overwrite_unmanaged_dir(
    spark, pairs_of, tmp_path
):
    def publish(output):
        with new_run(spark, str(output)) as run:
            pairs = derive(pairs_of([("s", 1, "q", "a")]), split="'test'")
            Run(spark, run.path(EXPORT_DIR)).write_csv(pairs)
            publish_export(run, str(output))

    publish(tmp_path / "own")
    assert (tmp_path / "own" / "current" / "csv" / "split=train").is_dir()
    assert collect_sorted_rows(read_export(spark, str(tmp_path / "own"), "csv")) == [
        ("test", "s", "q", "a")
    ]
    (tmp_path / "taken" / "current" / "notes").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        publish(tmp_path / "taken")
    assert (tmp_path / "taken" / "current" / "notes").is_dir()


def test_trace_duplicates_scans_skewed_input_once(spark, no_broadcasts):
    pairs = spark.range(30_000).selectExpr(
        "if(id < 20000, 'medquad', 'mentalchat') AS source",
        "id AS row_id",
        "if(id % 3 = 0, 'hot', string(id)) AS question",
        "if(id = 1, NULL, 'a') AS answer",
    )
    traced = trace_duplicates(pairs)
    first_row_ids = {row.row_id: row.first_row_id for row in traced.collect()}
    assert first_row_ids == {n: n if n % 3 else 20_001 for n in range(30_000)} | {
        1: None
    }
    assert "ReusedExchange" in get_physical_plan(traced)


def test_cli_release_splits_by_question(spark, datasets, data_dir, tmp_path, capsys):
    (tmp_path / "patterns.json").write_text('{"LINE": "555-[0-9]+"}')
    main(
        f"release-corpus --format=csv --counselling={datasets[0].path} --medical={datasets[1].path}"
        f" --policy={data_dir}/policy_texts.parquet --patterns={tmp_path}/patterns.json"
        f" --by-question --output={tmp_path}/out".split()
    )
    assert "duplicate" in capsys.readouterr().out
    exported = collect_sorted_rows(
        read_export(spark, f"{tmp_path}/out", "jsonl"), "question", "split"
    )
    assert (len(exported), len(set(exported)), len(dict(exported))) == (10, 9, 9)
    split_sizes = read_json_lines(tmp_path / "out" / "run-00000001" / "split_sizes")
    assert len(split_sizes) == 6 and sum(row["actual"] for row in split_sizes) == 10
