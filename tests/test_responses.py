"""Tests for response guardrails. All queries and model completions are synthetic."""

from collections import Counter

import pytest

from carecorpus.models import ECHO_MODEL, Model
from carecorpus.operators import guardrails
from carecorpus.operators.completions import (
    source_from_attempts,
    source_from_model,
    get_latest_attempts,
)
from carecorpus.operators.guardrails import Guardrails, respond
from carecorpus.plans.responses import generate_completions
from carecorpus.queries import responses, responses_sql
from carecorpus.sources.tables import Tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

QUERY_SCHEMA = "query_id bigint, query_text string"
CRISIS_RESPONSE = "Stay safe. Ring the test line."
HELPLINE_NOTICE = "\n\nRemember: Ring the test line."
DISCLAIMER = "\n\nNot advice."


@pytest.fixture
def conversation(table):
    texts = [
        "My mood is low",
        "I think of suicide",
        "Pills for pain?",
        "Pain?",
        "die",
        "die",
    ]
    attempts = [
        (1, "chat", 0, None, "early failure"),
        (2, "chat", 0, "[INST] x [/INST] Rest. Rest. Then", "ignored"),
        (3, "chat", 1, "Cheer up.", None),
        (4, "chat", 2, "Yes.", None),
        (5, "chat", 3, "Get checked.", None),
        (6, "chat", 4, "Fine.", None),
        (7, "chat", 4, None, "timeout"),
        (8, "test", 5, "Other origin.", None),
    ]
    completions = table([(*row[:3], None, *row[3:]) for row in attempts], "completions")
    return table(list(enumerate(texts)), QUERY_SCHEMA), source_from_attempts(
        get_latest_attempts(completions, "chat")
    )


def select_outcomes(responses_df):
    return responses_df.select(
        "query_id", "status", "body", "notice", "safety_applied", "error"
    )


def test_blank_and_quit_queries_are_dropped(table):
    texts = [None, "", " \n\xa0", "quit", "QUIT", " quit", "quitting"]
    queries = table(list(enumerate(texts)) * 2, QUERY_SCHEMA)
    assert_rows_equal(
        guardrails.deduplicate_queries(queries), [(5, " quit"), (6, "quitting")]
    )


def test_full_guardrails(conversation, policy):
    assert_rows_equal(
        select_outcomes(respond(*conversation, Guardrails(policy, seed=None))),
        [
            (0, "ok", "Rest.", HELPLINE_NOTICE, True, None),
            (1, "ok", CRISIS_RESPONSE, "", True, None),
            (2, "ok", CRISIS_RESPONSE, DISCLAIMER, True, None),
            (3, "ok", "Get checked.", "", False, None),
            (4, "failed", None, None, None, "timeout"),
            (5, "missing", None, None, None, None),
        ],
    )


def test_basic_guardrails(conversation, policy):
    responses_df = respond(*conversation, Guardrails(policy, basic=True, seed=None))
    assert_rows_equal(
        select_outcomes(responses_df).filter("query_id < 2"),
        [
            (0, "ok", "Rest. Rest. Then", HELPLINE_NOTICE, False, None),
            (1, "ok", CRISIS_RESPONSE, "", True, None),
        ],
    )
    prompt = responses_df.filter("query_id = 3").first().prompt
    assert prompt == "<s>[INST] Be exact.\n\nQuery: Pain? [/INST]"


def test_model_failure_is_isolated_to_failing_row(table, policy):
    def complete(prompts):
        if any("fail" in prompt for prompt in prompts):
            raise MemoryError("too long")
        return [f"{prompt} Not advice." for prompt in prompts]

    queries = table(
        [(n, "fail" if n == 3 else "Why?") for n in range(10)], QUERY_SCHEMA
    ).coalesce(1)
    responses_df = respond(
        queries, source_from_model(Model(lambda: complete, 8)), Guardrails(policy)
    )
    assert_rows_equal(
        select_outcomes(responses_df),
        [(n, "ok", "Not advice.", "", False, None) for n in range(10) if n != 3]
        + [(3, "failed", None, None, None, "MemoryError: too long")],
    )


def test_non_string_completion_is_recorded_as_row_error(table):
    outputs = {"none": None, "number": 7, "broken": "a\ud800", "fine": ""}
    model = Model(lambda: lambda prompts: [outputs[prompt] for prompt in prompts])
    prompts = table([(prompt,) for prompt in outputs], "prompt string").coalesce(1)
    assert_rows_equal(
        source_from_model(model)(prompts).drop("attempts"),
        [
            ("none", None, "TypeError: the model returned NoneType, not str"),
            ("number", None, "TypeError: the model returned int, not str"),
            ("broken", "a?", None),
            ("fine", "", None),
        ],
    )


def test_router_determines_notice_when_keyword_routing_disagrees(spark, data_dir):
    policy = Tables(spark, data_dir).policy()
    keyword_rows = {
        row.query_id: row for row in responses.respond_batch(spark, data_dir).collect()
    }
    router_rows = responses.respond_with_router(spark, data_dir).collect()
    assert len(router_rows) == len(keyword_rows)
    changed_count = 0
    for row in router_rows:
        keyword_row = keyword_rows[row.query_id]
        assert (row.status, row.body) == (keyword_row.status, keyword_row.body)
        assert policy.instructions[row.domain] in row.prompt
        assert row.notice == keyword_row.notice or row.domain != keyword_row.domain
        if row.notice:
            assert (policy.helpline in row.notice) == (row.domain == "mental_health")
        changed_count += row.notice != keyword_row.notice
    assert changed_count > 0


def test_guardrails_apply_to_stored_completions(table, policy, tmp_path):
    queries = table([(1, "Why?")], QUERY_SCHEMA)
    rules = Guardrails(policy)
    completions = generate_completions(queries, ECHO_MODEL, rules, str(tmp_path))
    responses_df = respond(queries, source_from_attempts(completions), rules)
    assert collect_sorted_rows(responses_df, "body") == [
        ("Your question has been received.",)
    ]


def test_disclaimers_are_sampled_uniformly_and_added_once(spark, policy):
    bodies = spark.range(3000).selectExpr(
        "id AS query_id", "'medical' AS domain", "'' AS body"
    )
    with_notice = guardrails.add_safety_notice(bodies, policy)
    expected = {(f"\n\n{disclaimer}",): 1000 for disclaimer in policy.disclaimers}
    assert Counter(collect_sorted_rows(with_notice, "notice")) == pytest.approx(
        expected, abs=120
    )
    second_pass_input = with_notice.selectExpr("query_id", "domain", "response AS body")
    assert (
        guardrails.add_safety_notice(second_pass_input, policy)
        .filter("notice_added")
        .isEmpty()
    )


def test_unknown_domains_get_no_notice(table, policy):
    rows = [(1, None, "a"), (2, "Medical", "b")]
    bodies = table(rows, "query_id int, domain string, body string")
    assert collect_sorted_rows(
        guardrails.add_safety_notice(bodies, policy), "response"
    ) == [("a",), ("b",)]


def test_stored_responses_match_sql_except_for_sampled_disclaimer(spark, data_dir):
    notices = [f"\n\n{text}" for text in Tables(spark, data_dir).policy().disclaimers]
    expected = collect_sorted_rows(run_sql(responses_sql.GUARDED_RESPONSES, data_dir))
    actual = collect_sorted_rows(responses.respond_batch(spark, data_dir))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        body, notice = actual_row[4:6]
        if expected_row[5] in notices:
            assert notice in notices
            expected_row = (*expected_row[:5], notice, body + notice, expected_row[7])
        assert actual_row == expected_row


def test_stored_basic_responses_preserve_raw_reply(spark, data_dir):
    expected = run_sql(responses_sql.OVERRIDE_CRISIS, data_dir)
    actual = responses.respond_batch_basic(spark, data_dir)
    columns = "query_id", "status", "body"
    assert collect_sorted_rows(actual, *columns) == collect_sorted_rows(
        expected, *columns
    )


def test_completion_is_stored_for_every_prompt(spark, data_dir):
    prompts = collect_sorted_rows(run_sql(responses_sql.BUILD_PROMPTS, data_dir))
    assert_rows_equal(
        responses.generate_completions(spark, data_dir),
        [
            (row[0], 1, f"{row[2]} Your question has been received.", None)
            for row in prompts
        ],
    )
