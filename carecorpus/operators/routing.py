"""Route each query to the mental-health or medical domain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.constants import DOMAINS
from carecorpus.frames import derive
from carecorpus.functions.sql import Sql, is_finite, literal
from carecorpus.functions.text import count_contained, lower_or_empty
from carecorpus.lexicons import MEDICAL_KEYWORDS, MENTAL_HEALTH_KEYWORDS
from carecorpus.operators.router_model import Router, with_features

KEYWORD_CONFIDENCE = 0.7
TIE_CONFIDENCE = 0.5


def route_by_keywords(
    df: DataFrame,
    text: Sql = "query_text",
    mental_health_keywords: Sequence[str] = MENTAL_HEALTH_KEYWORDS,
    medical_keywords: Sequence[str] = MEDICAL_KEYWORDS,
) -> DataFrame:
    """Route to the domain with more keyword matches in the text; ties go to the medical domain.

    Adds `mental_score`, `medical_score`, an `undecided` flag for ties, and the columns that
    `route` adds.
    """
    scored_df = derive(
        derive(df, _lowered=lower_or_empty(text)),
        mental_score=count_contained("_lowered", mental_health_keywords),
        medical_score=count_contained("_lowered", medical_keywords),
    )
    is_tie = "mental_score = medical_score"
    confidence = (
        f"if({is_tie}, {literal(TIE_CONFIDENCE)}, {literal(KEYWORD_CONFIDENCE)})"
    )
    decision_columns = _build_decision_columns(
        "medical_score >= mental_score", confidence
    )
    return derive(scored_df, undecided=is_tie, **decision_columns).drop("_lowered")


def route(
    df: DataFrame, text: Sql = "query_text", router: Router | None = None
) -> DataFrame:
    """Add `domain`, `predicted_label` and `confidence`, using `router` if given, else keywords."""
    if router is None:
        return route_by_keywords(df, text).drop(
            "mental_score", "medical_score", "undecided"
        )
    return route_by_features(with_features(df, text), router).drop("features")


def route_by_features(df: DataFrame, router: Router) -> DataFrame:
    """Route with a trained router, using the `features` column added by `with_features`."""
    return _route_by_margin(df.withColumn("_margin", router.margin("features")))


def route_from_logits(df: DataFrame, logits: Sql = "router_logits") -> DataFrame:
    """Route by an external router's logits; outputs are null unless they are two finite values."""
    margin = f"double(get({logits}, 1)) - double(get({logits}, 0))"
    is_valid = f"size({logits}) = 2 AND {is_finite(margin)}"
    return _route_by_margin(derive(df, _margin=f"if({is_valid}, {margin}, NULL)"))


def _route_by_margin(df: DataFrame) -> DataFrame:
    """Route by `_margin`, the log-odds of the medical domain; ties go to mental health."""
    decision_columns = _build_decision_columns(
        "_margin > 0", "1 / (1 + exp(-abs(_margin)))"
    )
    return derive(df, **decision_columns).drop("_margin")


def _build_decision_columns(is_medical: Sql, confidence: Sql) -> dict[str, Sql]:
    label = f"int({is_medical})"
    domain = f"get({literal(DOMAINS)}, {label})"
    return {"predicted_label": label, "domain": domain, "confidence": confidence}
