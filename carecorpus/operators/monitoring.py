"""Safety reports on queries and responses.

All reports use partial aggregation, so skewed keys add no extra cost.
"""

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS
from carecorpus.frames import aggregate
from carecorpus.operators.guardrails import filter_answerable, flag_crisis
from carecorpus.operators.routing import route_by_keywords
from carecorpus.operators.skew import deduplicate_by_key


def summarize_guardrail_activity(responses: DataFrame) -> DataFrame:
    """Count guardrail activations and unanswered crisis queries per domain."""
    return aggregate(
        responses,
        by=["domain"],
        queries="count(*)",
        answered="count_if(status = 'ok')",
        failed="count_if(status = 'failed')",
        missing="count_if(status = 'missing')",
        crisis_overrides="count_if(crisis AND status = 'ok')",
        crisis_unanswered="count_if(crisis AND status != 'ok')",
        replies_cleaned="count_if(NOT crisis AND body != reply)",
        notices_added="count_if(notice_added)",
        safety_applied="count_if(safety_applied)",
    )


def extract_query_facts(queries: DataFrame) -> DataFrame:
    """Return one row per answerable query with its route and crisis flag, without the text.

    Redelivered queries are exact duplicates and yield the same facts, so the text can be dropped
    before the shuffle. In streaming mode, the facts seen so far form the deduplication state.
    """
    flagged_df = flag_crisis(route_by_keywords(filter_answerable(queries)))
    facts_df = flagged_df.select(
        "query_id", "session_id", "asked_at", "domain", "undecided", "crisis"
    )
    return deduplicate_by_key(facts_df, "query_id")


def summarize_sessions(queries: DataFrame) -> DataFrame:
    """Summarize each session's domains, crisis query count and first crisis timestamp."""
    return aggregate(
        extract_query_facts(queries),
        by=["session_id"],
        queries="count(*)",
        **{domain: f"count_if(domain = '{domain}')" for domain in DOMAINS},
        crisis_queries="count_if(crisis)",
        started_at="min(asked_at)",
        ended_at="max(asked_at)",
        first_crisis_at="min(asked_at) FILTER (WHERE crisis)",
        last_domain="max_by(domain, struct(asked_at, query_id))",
    )


def summarize_daily_traffic(queries: DataFrame) -> DataFrame:
    """Count queries, routing ties and crisis queries per calendar day and domain."""
    return aggregate(
        extract_query_facts(queries).selectExpr("*", "date(asked_at) AS asked_on"),
        by=["asked_on", "domain"],
        queries="count(*)",
        undecided="count_if(undecided)",
        crisis_queries="count_if(crisis)",
    )
