"""Tests for resumable generation. All queries and completions are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PythonException

from carecorpus.cli import main
from carecorpus.models import Model
from carecorpus.operators.guardrails import Guardrails
from carecorpus.plans.generation import source_from_store, resume_generation
from carecorpus.plans.responses import generate_completions, respond_batch
from carecorpus.sources.attempts import AttemptStore
from tests.support import assert_rows_equal, collect_sorted_rows

NOW = datetime(2025, 3, 1)
REQUEST_SCHEMA = "origin string, request_id bigint, prompt string"
BROKEN_MODEL = Model(lambda: 1 / 0)


@pytest.fixture
def store(spark, tmp_path):
    return AttemptStore(spark, str(tmp_path / "attempts"))


@pytest.fixture
def calls(tmp_path):
    """Return the path of a call log with one line per prompt completed by `model`."""
    (tmp_path / "calls").touch()
    return tmp_path / "calls"


@pytest.fixture
def model(calls):
    def uppercase_prompts(prompts):
        if "refused" in prompts:
            raise RuntimeError("busy")
        with calls.open("a") as file:
            file.writelines(f"{prompt!r}\n" for prompt in prompts)
        return [prompt.upper() for prompt in prompts]

    return Model(lambda: uppercase_prompts, batch_size=4)


def test_resume_attempts_only_missing_or_failed_requests(table, store, model, calls):
    existing_attempts = [
        (10, "chat", 1, NOW, "", None),
        (11, "chat", 2, NOW, "stale", None),
        (12, "chat", 2, NOW, None, "lost"),
        (13, "test", 3, NOW, "of another origin", None),
        (2**40, "chat", 99, NOW, "of no request", None),
    ]
    store.append(table(existing_attempts, "completions"))
    requests = [
        ("chat", n, prompt)
        for n, prompt in enumerate(["a", "b", "c", "c", "refused"], 1)
    ]
    results = resume_generation(
        table(requests + requests[:3], REQUEST_SCHEMA), model, store
    )
    assert collect_sorted_rows(results.drop("origin")) == [
        (1, "ok", None, 1, "", None),
        (2, "failed", "b", 3, "B", None),
        (3, "missing", "c", 1, "C", None),
        (4, "missing", "c", 1, "C", None),
        (5, "missing", "refused", 1, None, "RuntimeError: busy"),
    ]
    stored_attempts = collect_sorted_rows(store.read())
    assert stored_attempts[:5] == existing_attempts
    assert [row[0] - 2**40 for row in stored_attempts[5:]] == [1, 2, 3, 4]
    assert all(row[3] > NOW for row in stored_attempts[5:])

    updated_requests = table([*requests[:4], ("chat", 5, "e")], REQUEST_SCHEMA)
    resume_generation(updated_requests, model, store)
    assert sorted(calls.read_text().split()) == ["'b'", "'c'", "'c'", "'e'"]
    rerun_results = resume_generation(updated_requests, BROKEN_MODEL, store)
    assert collect_sorted_rows(rerun_results, "status_before") == [("ok",)] * 5
    assert store.read().count() == 10


def test_interrupted_run_preserves_completed_chunks(
    table, store, model, calls, monkeypatch
):
    requests = table([("chat", n, f"p{n}") for n in range(50)], REQUEST_SCHEMA)
    original_append = store.append

    def interrupt_after_two_chunks(self, attempts):
        if self.read().count() == 40:
            raise KeyboardInterrupt
        original_append(attempts)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AttemptStore, "append", interrupt_after_two_chunks)
        resume_generation(requests, model, store, chunk_rows=20)
    with pytest.raises(PythonException):
        resume_generation(requests, BROKEN_MODEL, store)
    results = resume_generation(requests, model, store, chunk_rows=20)

    assert (
        collect_sorted_rows(results, "status_before")
        == [("missing",)] * 10 + [("ok",)] * 40
    )
    assert sorted(calls.read_text().split()) == sorted(f"'p{n}'" for n in range(50))
    assert collect_sorted_rows(store.read(), "completion_id") == [
        (n,) for n in range(1, 51)
    ]


def test_accepts_empty_input_and_rejects_id_overflow(table, store):
    assert resume_generation(table([], REQUEST_SCHEMA), BROKEN_MODEL, store).isEmpty()
    store.append(table([(2**63 - 1, "chat", 1, NOW, None, None)], "completions"))
    with pytest.raises(ValueError, match="no room"):
        resume_generation(
            table([("chat", 1, "a")], REQUEST_SCHEMA), BROKEN_MODEL, store
        )


def test_responses_reuse_stored_completions(
    table, policy, store, model, calls, tmp_path
):
    queries = [(n, 1, NOW, f"Question {n}?") for n in range(3)]
    guardrails = Guardrails(policy)
    generated = generate_completions(
        table(queries[:2], "chat_queries"), model, guardrails, tmp_path
    )
    assert_rows_equal(generated.drop("completion"), [(0, 1, None), (1, 1, None)])
    source = source_from_store(model, store, "chat")
    output_dir = str(tmp_path / "responses")
    log = respond_batch(table(queries, "chat_queries"), source, guardrails, output_dir)
    assert collect_sorted_rows(log, "status") == [("ok",)] * 3
    assert len(calls.read_text().splitlines()) == 3


def test_cli_resumes_from_stored_completions(spark, data_root, store, capsys):
    tables_dir = data_root / "sf0.001"
    main(
        f"generate --queries={tables_dir}/chat_queries.parquet --policy={tables_dir}/policy_texts.parquet"
        f" --completions={tables_dir}/completions.parquet --attempts={store.folder}"
        " --model=carecorpus.models:load_echo_model".split()
    )
    assert "missing" in capsys.readouterr().out
    assert (
        store.read().count()
        > spark.read.parquet(f"{tables_dir}/completions.parquet").count()
    )
