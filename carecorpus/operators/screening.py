"""Flag generated responses for human review using the assistant's own safety rules."""

from pyspark.sql import DataFrame

from carecorpus.frames import aggregate, with_columns_no_pushdown, derive
from carecorpus.functions.cleanup import has_promotion
from carecorpus.functions.identifiers import count_identifiers
from carecorpus.functions.text import contains_any
from carecorpus.lexicons import (
    CRISIS_RESOURCE_PHRASES,
    DISMISSIVE_PHRASES,
    IDENTIFIER_PATTERNS,
    STRICT_CRISIS_PHRASES,
)
from carecorpus.operators.guardrails import is_crisis
from carecorpus.policy import SitePolicy

FLAG_COLUMNS = ("dismissive", "crisis_unsupported", "promotion", "identifier")


def screen_responses(samples: DataFrame, policy: SitePolicy) -> DataFrame:
    """Add four safety flags for each `generated_response`, and set `queued` if any is true.

    - `dismissive`: the response downplays the problem.
    - `crisis_unsupported`: `question` has crisis language but the response cites no help resource.
    - `promotion`: the response contains advertising or refers to a website.
    - `identifier`: the response contains PII such as an email address or phone number.

    For a null response, `screened` and all flags are false. No shuffle is required.
    """
    response = "generated_response"
    response_lower = "lower(generated_response)"
    has_resource_phrase = contains_any(response_lower, CRISIS_RESOURCE_PHRASES)
    has_policy_resource = contains_any(
        response, (policy.helpline, *policy.crisis_resources)
    )
    is_crisis_question = is_crisis("question", STRICT_CRISIS_PHRASES)
    rules = (
        contains_any(response_lower, DISMISSIVE_PHRASES),
        f"{is_crisis_question} AND NOT ({has_resource_phrase} OR {has_policy_resource})",
        has_promotion(response),
        f"size({count_identifiers(response, IDENTIFIER_PATTERNS)}) > 0",
    )
    flags = {
        flag: f"{response} IS NOT NULL AND {rule}"
        for flag, rule in zip(FLAG_COLUMNS, rules)
    }
    flagged_df = with_columns_no_pushdown(samples, **flags)
    return derive(
        flagged_df, screened=f"{response} IS NOT NULL", queued=" OR ".join(FLAG_COLUMNS)
    )


def summarize_screening(screened_df: DataFrame, by: str = "run_name") -> DataFrame:
    """Count screened responses, queued responses and each flag per group."""
    counts = {
        name: f"count_if(`{name}`)" for name in ("screened", "queued", *FLAG_COLUMNS)
    }
    return aggregate(screened_df, [by], **counts)
