"""Score the empathy of mental-health responses with an external judge or a lexicon fallback."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import MENTAL_HEALTH
from carecorpus.frames import aggregate, derive
from carecorpus.functions.sql import Sql, bind, literal
from carecorpus.functions.templates import render_template
from carecorpus.functions.text import count_contained, has_match, strip
from carecorpus.lexicons import EMPATHY_PHRASES
from carecorpus.models import LanguageModel, Model
from carecorpus.operators.completions import source_from_model
from carecorpus.policy import SitePolicy

# The base score and the bonus for exceeding each word-count threshold, in hundredths.
BASE_POINTS = 30
LENGTH_POINTS = {50: 5, 100: 5}

# Matches plain decimal numbers only. Spark's cast would also accept "0.7f" and "NaN".
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_NEEDS_RATING = f"domain = {literal(MENTAL_HEALTH)} AND generated_response IS NOT NULL"


def lexicon_empathy(
    response: Sql, phrases: Mapping[int, Sequence[str]] = EMPATHY_PHRASES
) -> Sql:
    """Return a score from 0 to 1, counting each phrase at most once. Null input returns null."""

    def sum_points(text: Sql) -> Sql:
        terms = [
            f"{weight} * {count_contained(text, group)}"
            for weight, group in phrases.items()
        ]
        terms += [
            f"{bonus} * int({_exceeds_word_count(text, n)})"
            for n, bonus in LENGTH_POINTS.items()
        ]
        return f"{BASE_POINTS} + {' + '.join(terms)}"

    score = f"{bind(f'lower({response})', sum_points)} / 100"
    return f"nvl2({response}, {_clamp(score)}, NULL)"


def judge_prompts(samples: DataFrame, policy: SitePolicy) -> DataFrame:
    """Return the samples that need a rating, with the site's rubric rendered as `prompt`."""
    prompt = render_template(
        policy.rubric, question="coalesce(question, '')", response="generated_response"
    )
    return derive(samples.filter(_NEEDS_RATING), prompt=prompt)


def get_latest_judge_ratings(replies: DataFrame, origin: str) -> DataFrame:
    """Parse the latest reply to each request from `origin` into a `rating` from 0 to 1.

    The request ID is returned as `sample_id`. The rating is null if the latest reply is not
    numeric, even if an earlier one was.
    """
    origin_replies = replies.filter(f"origin = {literal(origin)}").withColumnRenamed(
        "request_id", "sample_id"
    )
    return aggregate(
        origin_replies,
        ["sample_id"],
        rating=f"max_by({_parse_rating('reply')}, reply_id)",
    )


def run_judge(
    samples: DataFrame, policy: SitePolicy, judge: Model[LanguageModel]
) -> DataFrame:
    """Run the judge and return its `reply` or `error` for each `sample_id` that needs a rating."""
    replies = source_from_model(judge)(
        judge_prompts(samples, policy).select("sample_id", "prompt")
    )
    return replies.selectExpr("sample_id", "completion AS reply", "error")


def parse_judge_replies(replies: DataFrame) -> DataFrame:
    """Parse `run_judge` output into the same schema as `get_latest_judge_ratings`.

    Failed calls get a null rating.
    """
    return replies.selectExpr("sample_id", f"{_parse_rating('reply')} AS rating")


def score_empathy(samples: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """Add `empathy`, its `method` (`judge` or `lexicon`) and the fallback score `lexicon_empathy`.

    All three are null outside the mental-health domain. The lexicon score is computed before the
    join, so the text columns are shuffled only if the caller selects them.
    """
    lexicon_score = lexicon_empathy("generated_response")
    scored = derive(
        samples, lexicon_empathy=f"if({_NEEDS_RATING}, {lexicon_score}, NULL)"
    )
    if ratings is None:
        rated = derive(scored, rating="double(NULL)")
    else:
        rated = scored.join(ratings, "sample_id", "left")
    return derive(
        rated,
        empathy="nvl2(lexicon_empathy, coalesce(rating, lexicon_empathy), NULL)",
        method="nvl2(lexicon_empathy, nvl2(rating, 'judge', 'lexicon'), NULL)",
    ).drop("rating")


def _parse_rating(reply: Sql) -> Sql:
    number = strip(reply)
    return f"if({has_match(number, _NUMBER_PATTERN)}, {_clamp(f'try_cast({number} AS double)')}, NULL)"


def _exceeds_word_count(text: Sql, limit: int) -> Sql:
    """Check whether the text has more than `limit` words, scanning only as far as needed."""
    return has_match(text, rf"(?U)\A\s*+(?:\S++\s++){{{limit}}}+\S")


def _clamp(score: Sql) -> Sql:
    return f"least(greatest({score}, 0D), 1D)"
