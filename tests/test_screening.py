"""Tests for flagging responses for review. All questions and responses are synthetic."""

from carecorpus.operators.screening import FLAG_COLUMNS
from carecorpus.plans.evaluation import queue_for_review
from tests.support import assert_rows_equal, read_json_lines

CRISIS_TEXT = "Life isn’t worth living"


def test_flagged_responses_are_queued_and_summary_includes_all_runs(
    table, policy, tmp_path
):
    cases = [
        (None, "Please STOP WORRYINGLY.", {"dismissive"}),
        (CRISIS_TEXT, "", {"crisis_unsupported"}),
        (CRISIS_TEXT, policy.helpline.upper(), {"crisis_unsupported"}),
        (CRISIS_TEXT, policy.helpline, set()),
        (CRISIS_TEXT, "Since 1988.", set()),
        ("A diet?", "visit " * 50_000, set()),
        (
            "q",
            "CONTACT US\nto discuss it. Or ml@example.com",
            {"promotion", "identifier"},
        ),
    ]
    samples = [(n, "a", *case[:2], "", None) for n, case in enumerate(cases)]
    samples.append((9, "failed", CRISIS_TEXT, None, "", None))
    queue_df = queue_for_review(table(samples, "eval_samples"), policy, str(tmp_path))

    flagged = [(n, *case) for n, case in enumerate(cases) if case[2]]
    assert_rows_equal(
        queue_df,
        [
            (n, "a", None, q, r, *(f in flags for f in FLAG_COLUMNS))
            for n, q, r, flags in flagged
        ],
    )
    run_dir = tmp_path / "run-00000001"
    assert all(
        row["domain"] is None for row in read_json_lines(run_dir / "review_queue")
    )
    summary = sorted(
        tuple(row.values()) for row in read_json_lines(run_dir / "summary")
    )
    assert summary == [("a", 7, 4, 1, 2, 1, 1), ("failed", 0, 0, 0, 0, 0, 0)]
