"""Score `generated_response` against `reference_answer` using word overlap metrics.

Call `compare_answers` first to add the columns that the scoring functions read. None of these
transformations triggers a shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carecorpus.frames import with_columns_no_pushdown, derive
from carecorpus.functions.overlap import ngram_overlap
from carecorpus.functions.porter import stem
from carecorpus.functions.sql import Sql, literal, safe_divide
from carecorpus.functions.text import normalize
from carecorpus.lexicons import SCORING_KEYWORDS

# Weights of BLEU-1, BLEU-2 and BLEU-4 in the blended score.
BLEU_BLEND_WEIGHTS = {1: 0.5, 2: 0.3, 4: 0.2}
# Pseudocount for an n-gram order with no matches (Chen and Cherry, 2014, smoothing 1).
BLEU_SMOOTHING = 0.1
KEYWORD_WEIGHT = 3
MAX_UNSTEMMED_LENGTH = 3

_TEXT_COLUMNS = ("generated_text", "reference_text")


def normalize_answers(samples: DataFrame) -> DataFrame:
    """Add the normalized `generated_text` and `reference_text` columns."""
    return with_columns_no_pushdown(
        samples,
        generated_text=normalize("generated_response"),
        reference_text=normalize("reference_answer"),
    )


def compare_answers(samples: DataFrame) -> DataFrame:
    """Add the normalized texts and the `ngrams`, `tokens` and `stems` overlap columns.

    All three overlaps are computed in a single round trip to Python, and Spark prunes any that
    no score uses.
    """
    overlaps = {
        "ngrams": ngram_overlap(*_TEXT_COLUMNS, max_n=max(BLEU_BLEND_WEIGHTS)),
        "tokens": ngram_overlap(*_TEXT_COLUMNS, tokens_of=_tokenize_ascii),
        "stems": ngram_overlap(*_TEXT_COLUMNS, tokens_of=_tokenize_and_stem),
    }
    return normalize_answers(samples).withColumns(overlaps)


def score_bleu(compared: DataFrame) -> DataFrame:
    """Add smoothed sentence BLEU as `bleu_1`, `bleu_2` and `bleu_4`, and their blend as `bleu`.

    All scores are 0 when the texts have no words in common (Papineni et al., 2002).
    """

    def precision_expr(n: int) -> Sql:
        match_count = f"greatest(ngrams.shared_{n}, {literal(BLEU_SMOOTHING)})"
        return f"{match_count} / greatest(ngrams.left - {n - 1}, 1)"

    def bleu_expr(order: int) -> Sql:
        brevity_penalty = "exp(least(1 - ngrams.right / ngrams.left, 0))"
        geometric_mean = (
            f"pow({' * '.join(map(precision_expr, range(1, order + 1)))}, 1 / {order})"
        )
        return f"if(ngrams.shared_1 = 0, 0D, {brevity_penalty} * {geometric_mean})"

    scored_df = derive(
        compared, **{f"bleu_{order}": bleu_expr(order) for order in BLEU_BLEND_WEIGHTS}
    )
    blend_expr = " + ".join(
        f"{literal(weight)} * bleu_{order}"
        for order, weight in BLEU_BLEND_WEIGHTS.items()
    )
    return derive(scored_df, bleu=blend_expr)


def score_rouge1(compared: DataFrame) -> DataFrame:
    """Add the ROUGE-1 F-measures `rouge` (stemmed) and `rouge_unstemmed` (Lin, 2004)."""

    def f_measure_expr(overlap_col: str) -> Sql:
        return safe_divide(
            f"2 * {overlap_col}.shared_1", f"{overlap_col}.left + {overlap_col}.right"
        )

    return derive(
        compared,
        rouge=f_measure_expr("stems"),
        rouge_unstemmed=f_measure_expr("tokens"),
    )


def score_keyword_f1(
    compared: DataFrame, keywords: Sequence[str] = SCORING_KEYWORDS
) -> DataFrame:
    """Add keyword-weighted `precision`, `recall` and `f1` over the distinct words of each text."""

    def word_set_expr(text: Sql) -> Sql:
        return f"array_remove(array_distinct(split(coalesce({text}, ''), ' ')), '')"

    def weighted_count_expr(words: Sql, matched_keywords: Sql) -> Sql:
        return f"size({words}) + {KEYWORD_WEIGHT - 1} * size({matched_keywords})"

    temp_columns = {
        "_generated_words": word_set_expr("generated_text"),
        "_expected_words": word_set_expr("reference_text"),
        "_generated_keywords": f"array_intersect(_generated_words, {literal(keywords)})",
        "_expected_keywords": f"array_intersect(_expected_words, {literal(keywords)})",
        "_generated": weighted_count_expr("_generated_words", "_generated_keywords"),
        "_expected": weighted_count_expr("_expected_words", "_expected_keywords"),
        "_common": weighted_count_expr(
            "array_intersect(_generated_words, _expected_words)",
            "array_intersect(_generated_keywords, _expected_keywords)",
        ),
    }
    return derive(
        derive(compared, **temp_columns),
        precision=safe_divide("_common", "_generated"),
        recall=safe_divide("_common", "_expected"),
        f1=safe_divide("2 * _common", "_generated + _expected"),
    ).drop(*temp_columns)


def _tokenize_ascii(word: str) -> list[str]:
    return re.findall("[a-z0-9]+", word)


def _tokenize_and_stem(word: str) -> list[str]:
    return [
        stem(t) if len(t) > MAX_UNSTEMMED_LENGTH else t for t in _tokenize_ascii(word)
    ]
