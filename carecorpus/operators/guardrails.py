"""Answer user queries with guardrails: prompt building, crisis handling and safety notices.

Queries have a `query_id` and a `query_text`. Every step except `deduplicate_queries` is a
row-level transformation, so the same code works in batch and streaming jobs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carecorpus.constants import DEFAULT_SEED, MEDICAL, MENTAL_HEALTH
from carecorpus.frames import with_columns_no_pushdown, derive
from carecorpus.functions.cleanup import clean_reply
from carecorpus.functions.draws import choose, random_bits
from carecorpus.functions.sql import Sql, literal, lookup
from carecorpus.functions.templates import PROMPT_TEMPLATE, render_template
from carecorpus.functions.text import (
    contains_any,
    contains_whole_phrase,
    is_blank,
    lower_or_empty,
)
from carecorpus.lexicons import CRISIS_PHRASES, PROMOTION_PATTERNS
from carecorpus.operators.completions import CompletionSource, attach_completions
from carecorpus.operators.router_model import Router
from carecorpus.operators.routing import route
from carecorpus.policy import SitePolicy

QUIT_COMMAND = "quit"
# Text inserted before an appended helpline or disclaimer.
HELPLINE_PREFIX = "\n\nRemember: "
DISCLAIMER_PREFIX = "\n\n"


@dataclass(frozen=True)
class Guardrails:
    """Configuration for answering queries.

    `basic` mode omits the no-links instruction, skips reply cleanup, and sets `safety_applied` only
    for crisis overrides. If `seed` is None, the first disclaimer is always used.
    """

    policy: SitePolicy
    router: Router | None = None
    basic: bool = False
    crisis_phrases: Sequence[str] = CRISIS_PHRASES
    promotions: Sequence[str] = PROMOTION_PATTERNS
    seed: int | None = DEFAULT_SEED


def filter_answerable(queries: DataFrame) -> DataFrame:
    """Drop queries whose text is null, blank or the quit command."""
    is_quit = f"lower(query_text) = {literal(QUIT_COMMAND)}"
    return queries.filter(f"NOT ({is_blank('query_text')} OR {is_quit})")


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Return the answerable queries, deduplicated by `query_id` to handle redelivery."""
    return filter_answerable(queries).dropDuplicates(["query_id"])


def is_crisis(text: Sql, phrases: Sequence[str] = CRISIS_PHRASES) -> Sql:
    """Check for a case-insensitive, whole-word crisis phrase match. Null input returns false."""
    return contains_whole_phrase(lower_or_empty(text), phrases)


def flag_crisis(
    queries: DataFrame, phrases: Sequence[str] = CRISIS_PHRASES
) -> DataFrame:
    """Add `crisis` and `crisis_type`."""
    flagged = with_columns_no_pushdown(queries, crisis=is_crisis("query_text", phrases))
    return derive(flagged, crisis_type="if(crisis, 'crisis_mental_health', 'safe')")


def build_prompts(
    routed: DataFrame, policy: SitePolicy, no_links: bool = True, output: str = "prompt"
) -> DataFrame:
    """Add a prompt built from the domain's instruction and the unmodified query text."""
    suffix = f" {policy.no_links}" if no_links else ""
    instructions = {
        domain: text + suffix for domain, text in policy.instructions.items()
    }
    prompt = render_template(
        PROMPT_TEMPLATE, instruction=lookup(instructions, "domain"), query="query_text"
    )
    return derive(routed, **{output: prompt})


def override_crisis(
    flagged: DataFrame, policy: SitePolicy, reply: Sql = "reply"
) -> DataFrame:
    """Add `body`: the crisis message if flagged, otherwise `reply`. Null unless `status` is `ok`."""
    body = f"if(crisis, {literal(policy.crisis_message)}, {reply})"
    return with_columns_no_pushdown(flagged, body=f"if(status = 'ok', {body}, NULL)")


def add_safety_notice(
    df: DataFrame,
    policy: SitePolicy,
    body: str = "body",
    key: Sequence[str] = ("query_id",),
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Add the domain-specific `notice`, the `notice_added` flag and the full `response`.

    Mental-health rows get the helpline and medical rows get a random disclaimer, unless the body
    already contains such a notice. If `seed` is None, the first disclaimer is used. All three
    columns are null when the body is null.
    """
    resources = (policy.helpline, *policy.crisis_resources)
    disclaimer_bits = "0" if seed is None else random_bits(key, seed, "disclaimer")
    notice = f"""CASE
        WHEN {body} IS NULL THEN NULL
        WHEN domain = {literal(MENTAL_HEALTH)} AND NOT {contains_any(body, resources)}
            THEN {literal(HELPLINE_PREFIX + policy.helpline)}
        WHEN domain = {literal(MEDICAL)} AND NOT {contains_any(body, policy.disclaimers)}
            THEN concat({literal(DISCLAIMER_PREFIX)}, {choose(disclaimer_bits, policy.disclaimers)})
        ELSE ''
    END"""
    with_notice = derive(df, notice=notice)
    return derive(
        with_notice, notice_added="notice != ''", response=f"concat({body}, notice)"
    )


def respond(
    queries: DataFrame, source: CompletionSource, guardrails: Guardrails
) -> DataFrame:
    """Route each query, get and clean its completion, apply guardrails and set `safety_applied`.

    Queries without a completion are retained with a null body and response.
    """
    policy = guardrails.policy
    if guardrails.basic:
        reply, safety_applied = "reply", "body != reply"
    else:
        reply = clean_reply("reply", guardrails.promotions)
        safety_applied = "nvl2(body, crisis OR notice_added, NULL)"
    return (
        route(queries, router=guardrails.router)
        .transform(flag_crisis, guardrails.crisis_phrases)
        .transform(build_prompts, policy, no_links=not guardrails.basic)
        .transform(attach_completions, source)
        .transform(override_crisis, policy, reply)
        .transform(add_safety_notice, policy, seed=guardrails.seed)
        .transform(derive, safety_applied=safety_applied)
    )
