"""Estimate how strongly each routing keyword predicts a domain."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecorpus.frames import aggregate, derive, create_local_df
from carecorpus.functions.text import count_contained, lower_or_empty
from carecorpus.lexicons import MEDICAL_KEYWORDS, MENTAL_HEALTH_KEYWORDS
from carecorpus.storage import materialize

INTERCEPT = "(intercept)"

_RESULT_SCHEMA = "feature string, examples bigint, odds_ratio double"


def fit_keyword_weights(
    examples: DataFrame,
    keywords: Sequence[str] = MENTAL_HEALTH_KEYWORDS + MEDICAL_KEYWORDS,
    penalty: float = 0.005,
) -> DataFrame:
    """Return the `examples` count and label-1 `odds_ratio` for each keyword and the intercept.

    Fits a logistic regression that minimizes mean log loss plus `penalty` times the sum of squared
    keyword weights (L2). Examples with the same keywords and label are first aggregated into one
    weighted row, so the optimizer iterates over a small table. The result is empty unless both
    labels are present.
    """
    spark = examples.sparkSession
    indicators = ", ".join(
        count_contained("question", [keyword]) for keyword in keywords
    )
    lowercased = derive(examples, question=lower_or_empty("question"))
    featurized = derive(lowercased, found=f"array({indicators})")
    aggregated = aggregate(featurized, ["found", "label"], count="count(*)")
    combinations = materialize(aggregated, "keyword-combinations")
    count_exprs = [f"sum(count * found[{index}])" for index in range(len(keywords))]
    has_both_labels, *counts = combinations.selectExpr(
        "min(label) < max(label)", *count_exprs, "sum(count)"
    ).first()
    if not has_both_labels:
        return create_local_df(spark, [], _RESULT_SCHEMA)

    model = LogisticRegression(
        weightCol="count", regParam=2 * penalty, standardization=False, maxIter=500
    ).fit(combinations.withColumn("features", array_to_vector(F.col("found"))))
    odds_ratios = np.exp([*model.coefficients.toArray(), model.intercept]).tolist()
    rows = zip([*keywords, INTERCEPT], counts, odds_ratios, strict=True)
    return create_local_df(spark, rows, _RESULT_SCHEMA)
