"""Tests for detecting data leakage between train and held-out splits. All texts are synthetic."""

import pytest

from carecorpus.cli import main
from carecorpus.operators.leakage import find_leaks, summarize_leaks
from carecorpus.sources.record_files import parse_lines
from tests.support import (
    assert_rows_equal,
    read_json_lines,
    make_record_line,
    get_shuffled_columns,
)

OUTCOME_COLUMNS = "line_id", "leak", "train_copies", "train_line_id"


@pytest.fixture
def lines_of(table):
    def build(*records):
        rows = [
            (line_id, split, make_record_line(question, answer, "medquad"))
            for line_id, (split, question, answer) in enumerate(records)
        ]
        return parse_lines(table([*rows, (-1, "test", '{"text":')], "finetune_lines"))

    return build


def test_reports_most_severe_leak_per_held_out_record(lines_of):
    lines = lines_of(
        ("train", "What is gout?", "A pain."),
        ("train", "What is gout?", "An arthritis."),
        ("train", "", ""),
        ("test", "What is gout?", "An arthritis."),
        ("validation", "WHAT  is\ngout?", "A pain."),
        ("test", "And lumbago?", "a PAIN."),
        ("test", "A pain.", "What is gout?"),
        ("test", "", ""),
        ("validation", "What is gout", "?A pain."),
        ("test", "What is gout", "?A pain."),
    )
    leaked = [(3, "pair", 1, 1), (4, "question", 2, 0), (5, "answer", 1, 0)]
    unseen = [(line_id, "none", 0, None) for line_id in range(6, 10)]
    assert_rows_equal(find_leaks(lines).select(*OUTCOME_COLUMNS), leaked + unseen)


def test_salts_skewed_question_without_shuffling_text(lines_of):
    records = [("test" if i % 2 else "train", "Why?", f"So {i}.") for i in range(200)]
    leaks = find_leaks(lines_of(*records), rows_per_salt=10)
    assert_rows_equal(
        leaks.select(*OUTCOME_COLUMNS),
        [(n, "question", 100, 0) for n in range(1, 200, 2)],
    )
    assert not set().union(*get_shuffled_columns(leaks)) & {
        "text",
        "question",
        "answer",
    }


def test_summary_is_empty_without_valid_records(lines_of):
    assert summarize_leaks(find_leaks(lines_of())).isEmpty()


def test_cli_audits_record_files(spark, tmp_path, capsys):
    records_dir = tmp_path / "records"
    output_dir = tmp_path / "audit"
    records_dir.mkdir()
    for split, questions in {"train": "ab", "validation": "c", "test": "Ad"}.items():
        lines = (make_record_line(question, split, "medquad") for question in questions)
        (records_dir / f"{split}.jsonl").write_text("\n".join(lines))
    main(["audit-leakage", f"--records={records_dir}", f"--output={output_dir}"])
    assert "unseen_share" in capsys.readouterr().out
    summary = read_json_lines(output_dir / "run-00000001" / "summary")
    assert {row["split"]: row["unseen_share"] for row in summary} == {
        "validation": 1,
        "test": 0.5,
    }
