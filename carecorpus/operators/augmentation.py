"""Augment labelled pairs for instruction tuning with guidance, openers and the chat template."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import DEFAULT_SEED, MEDICAL, MENTAL_HEALTH
from carecorpus.frames import derive
from carecorpus.functions.draws import choose, bernoulli_trial, random_bits
from carecorpus.functions.sql import Sql, literal, lookup
from carecorpus.functions.templates import CHAT_TEMPLATE, render_template
from carecorpus.functions.text import contains_any
from carecorpus.lexicons import PROFESSIONAL_CUES, REFERRAL_CUES
from carecorpus.policy import SitePolicy

# Probability that an opener is sampled for an answer, by domain.
STYLE_PREFIX_RATES = {MENTAL_HEALTH: 0.4, MEDICAL: 1.0}


def append_guidance(
    pairs: DataFrame,
    policy: SitePolicy,
    referral_cues: Sequence[str] = REFERRAL_CUES,
    professional_cues: Sequence[str] = PROFESSIONAL_CUES,
) -> DataFrame:
    """Add `guided_answer` and the type of `guidance` that was appended, if any.

    A mental-health question with a crisis cue gets a `referral`, and a medical answer that mentions
    no professional gets a `reminder`. Cues match as substrings, so "die" matches "diet".
    """
    has_crisis_cue = contains_any("lower(question)", referral_cues)
    mentions_professional = contains_any("lower(answer)", professional_cues)
    guidance = f"""CASE
        WHEN domain = {literal(MENTAL_HEALTH)} AND {has_crisis_cue} THEN 'referral'
        WHEN domain = {literal(MEDICAL)} AND NOT {mentions_professional} THEN 'reminder'
    END"""
    guidance_text = lookup(
        {"referral": policy.referral, "reminder": policy.reminder}, "guidance"
    )
    with_guidance = derive(pairs, guidance=guidance)
    return derive(
        with_guidance, guided_answer=f"concat_ws(' ', answer, {guidance_text})"
    )


def add_style_prefix(
    pairs: DataFrame,
    policy: SitePolicy,
    body: Sql = "answer",
    key: Sequence[str] = ("line_id",),
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = STYLE_PREFIX_RATES,
) -> DataFrame:
    """Add an `opener` sampled for the row's domain (possibly empty) and `output` (opener + body)."""
    trial_bits = random_bits(key, seed, "opener-rate")
    choice_bits = random_bits(key, seed, "opener")
    when_clauses = " ".join(
        f"WHEN domain = {literal(domain)} AND {bernoulli_trial(trial_bits, rate)}"
        f" THEN {choose(choice_bits, policy.openers[domain])}"
        for domain, rate in rates.items()
    )
    with_opener = derive(pairs, opener=f"CASE {when_clauses} ELSE '' END")
    return derive(with_opener, output=f"concat(opener, {body})")


def render_chat(
    pairs: DataFrame, policy: SitePolicy, answer: Sql = "answer"
) -> DataFrame:
    """Add the domain's `instruction` and `text`, the full exchange rendered in the chat template."""
    with_instruction = derive(pairs, instruction=lookup(policy.instructions, "domain"))
    text = render_template(
        CHAT_TEMPLATE, instruction="instruction", query="question", answer=answer
    )
    return derive(with_instruction, text=text)
