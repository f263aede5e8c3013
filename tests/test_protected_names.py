"""Tests for table-backed protected names. All names and numbers are synthetic."""

from dataclasses import replace

import pytest

from carecorpus.models import CUE_TAGGER
from carecorpus.operators.mentions import flag_mentions
from carecorpus.operators.redaction import DEFAULT_RULES, STRICT_RULES, deidentify
from carecorpus.operators.tagging import attach_tagged_entities
from carecorpus.policy import SitePolicy
from carecorpus.protected_names import KINDS, InlineProtectedNames, ProtectedNamesTable
from carecorpus.queries import deidentification, deidentification_sql
from carecorpus.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SAMPLE_PROTECTED_NAMES = InlineProtectedNames(
    ("zorbax", "800-555-0199"), ("kim",), ("oslo",)
)


@pytest.fixture(scope="module")
def as_table(table):
    names_by_kind = zip(
        KINDS,
        (
            SAMPLE_PROTECTED_NAMES.terms,
            SAMPLE_PROTECTED_NAMES.organizations,
            SAMPLE_PROTECTED_NAMES.places,
        ),
    )
    rows = [
        (kind, name) for kind, names in names_by_kind for name in (*names, *names, None)
    ]
    return ProtectedNamesTable.of(
        table([*rows, ("helpline", "lee")], "kind string, content string")
    )


def test_redaction_with_million_term_table_matches_inline_lists(
    spark, data_dir, no_broadcasts
):
    tables = Tables(spark, data_dir)
    synthetic_terms = spark.range(1_000_000).selectExpr(
        "'t' || id", "'protected_term'", "'term ' || id"
    )
    policy = SitePolicy.from_table(tables.read("policy_texts").union(synthetic_terms))
    assert policy.protected.names.count() > 1_000_000
    assert replace(policy, protected=tables.policy().protected) == tables.policy()

    tagged = tables.pairs().transform(deidentification.load_stored_entities(tables))
    redacted = deidentify(tagged, deidentification.build_site_rules(policy))
    assert_rows_equal(
        redacted,
        collect_sorted_rows(run_sql(deidentification_sql.DEIDENTIFY_PAIRS, data_dir)),
    )


def test_mention_flags_match_for_table_and_inline_names(table, as_table):
    names = [" ZORBAX\n", "Zorbaxes", "Kim", "Oslo", "Lee", "", "{0}"]
    windows = table(
        [
            (0, name, name, context)
            for name in names * 2
            for context in ("medical", "neutral")
        ],
        "mention_id bigint, span_text string, window_text string, context string",
    )
    expected = flag_mentions(windows, SAMPLE_PROTECTED_NAMES)
    actual = flag_mentions(windows, as_table)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    ("rules", "number"), [(DEFAULT_RULES, "800-555-0199"), (STRICT_RULES, "[PHONE]")]
)
def test_preserves_protected_spans_and_runs_tagger_once(
    spark, pairs_of, data_dir, as_table, rules, number
):
    texts = "Mr Zorbax, Mr Kim and Mr Zorbax", "Ring 800-555-0199 or 800-555-0198"
    pairs = pairs_of([("s", 1, *texts), ("s", 1, *texts), ("s", 2, None, "")])
    tagged = attach_tagged_entities(
        pairs, CUE_TAGGER, Tables(spark, data_dir).prototypes()
    )
    redacted = deidentify(tagged, replace(rules, protected=as_table))
    expected_row = (
        1,
        "Mr Zorbax, Mr [ANONYMIZED] and Mr Zorbax",
        f"Ring {number} or [PHONE]",
    )
    assert get_physical_plan(redacted).count("tag_texts(") == 1
    assert_rows_equal(
        redacted.drop("source", "redactions"),
        [expected_row, expected_row, (2, None, "")],
    )
