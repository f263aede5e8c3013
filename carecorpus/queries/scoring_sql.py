"""DuckDB SQL equivalents of the scoring queries."""

from collections.abc import Mapping

from carecorpus.functions import porter
from carecorpus.lexicons import (
    CRISIS_RESOURCE_PHRASES,
    DISMISSIVE_PHRASES,
    EMPATHY_PHRASES,
    PROMOTION_PATTERNS,
    SCORING_KEYWORDS,
    STRICT_CRISIS_PHRASES,
)
from carecorpus.queries.deidentification_sql import MATCHES_CTE
from carecorpus.queries.responses_sql import cleaned, contains_whole_phrase, responses
from carecorpus.queries.shared_sql import (
    RECORDS_CTES,
    SPACE_PATTERN,
    SPACE_CHARACTERS,
    contains_any,
    count_contained,
    to_list_literal,
    to_lowercase,
    lookup_policy_text,
    strip_whitespace,
)

_SCORE_NAMES = ("empathy", "bleu", "rouge", "precision", "recall", "f1")
_SCORE_COLUMNS = ", ".join(_SCORE_NAMES)


def _normalize_text(text: str) -> str:
    text = strip_whitespace(to_lowercase(text))
    for pattern, replacement in (
        (f"{SPACE_PATTERN}+", " "),
        (r"[^\pL\pN_ .,;:!?-]", ""),
        (r"\.+", "."),
        ("!+", "!"),
        (r"\?+", "?"),
    ):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return text


def _shape(word: str) -> str:
    """Build an expression that replaces each vowel in `word` with V and each consonant with C."""
    for pattern, replacement in (("[aeiou]", "V"), ("([^V])y", r"\1V"), ("[^V]", "C")):
        word = f"regexp_replace({word}, '{pattern}', '{replacement}', 'g')"
    return word


def _stemming_step(words_sql: str, suffix_pattern: str, when_clauses: str) -> str:
    """Split each `stem` into `base` and its longest `suffix`, then apply the WHEN clauses."""
    return f"""
    SELECT word, CASE WHEN suffix = '' THEN stem {when_clauses} ELSE stem END AS stem
    FROM (
        SELECT DISTINCT word, stem, regexp_extract(stem, '({suffix_pattern})$') AS suffix,
            left(stem, length(stem) - length(suffix)) AS base, {_shape("base")} AS shape,
            len(regexp_extract_all(shape, 'VC')) AS m,
            shape LIKE '%CVC' AND NOT regexp_matches(base, '[wxy]$') AS ends_cvc
        FROM ({words_sql})
    )"""


def _build_suffix_rules(rules: Mapping[str, str], condition: str) -> tuple[str, str]:
    return "|".join(rules), f"WHEN {condition} THEN base || (MAP {dict(rules)})[suffix]"


def _stem_words(words_sql: str) -> str:
    participle_clauses = r"""
        WHEN suffix = 'eed' THEN if(m > 0, base || 'ee', stem)
        WHEN shape NOT LIKE '%V%' THEN stem
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN base[-1] = base[-2] AND shape LIKE '%C' AND base[-1] NOT IN ('l', 's', 'z')
            THEN left(base, -1)
        WHEN true THEN base || if(m = 1 AND ends_cvc, 'e', '')"""
    for suffix_pattern, when_clauses in (
        _build_suffix_rules(porter.STEP_1A, "true"),
        ("eed|ed|ing", participle_clauses),
        _build_suffix_rules({"y": "i"}, "shape LIKE '%V%'"),
        _build_suffix_rules(porter.STEP_2, "m > 0"),
        _build_suffix_rules(porter.STEP_3, "m > 0"),
        _build_suffix_rules(
            porter.STEP_4, "m > 1 AND (suffix != 'ion' OR base[-1] IN ('s', 't'))"
        ),
        _build_suffix_rules({"e": ""}, "m > 1 OR m = 1 AND NOT ends_cvc"),
        _build_suffix_rules({"l": ""}, "m > 1 AND base LIKE '%l'"),
    ):
        words_sql = _stemming_step(words_sql, suffix_pattern, when_clauses)
    return words_sql


def _clipped_f_measure(token_expr: str) -> str:
    return f"""
    SELECT sample_id, 2 * sum(least(generated, total - generated)) / sum(total) AS score
    FROM (
        SELECT sample_id, count(*) FILTER (is_generated) AS generated, count(*) AS total
        FROM ascii_words LEFT JOIN stems USING (word)
        GROUP BY sample_id, {token_expr}
    )
    GROUP BY sample_id"""


_SAMPLES_CTE = "samples AS (SELECT * FROM eval_samples)"

_NORMALIZED_ANSWERS_CTES = f"""
normalized AS MATERIALIZED (
    SELECT sample_id, {_normalize_text("generated_response")} AS generated_text,
        {_normalize_text("reference_answer")} AS reference_text
    FROM samples
),
sides AS MATERIALIZED (
    SELECT sample_id, side = 'generated_text' AS is_generated, text,
        regexp_extract_all(text, '[^ ]+') AS found
    FROM normalized UNPIVOT (text FOR side IN (generated_text, reference_text))
),
tokens AS MATERIALIZED (
    SELECT sample_id, is_generated, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM sides
)"""

_BLEU_CTES = """
grams AS (
    FROM (
        SELECT sample_id, is_generated, token AS g1,
            g1 || ' ' || lead(token, 1) OVER in_text AS g2,
            g2 || ' ' || lead(token, 2) OVER in_text AS g3,
            g3 || ' ' || lead(token, 3) OVER in_text AS g4
        FROM tokens
        WINDOW in_text AS (PARTITION BY sample_id, is_generated ORDER BY place)
    ) UNPIVOT (gram FOR size IN (g1, g2, g3, g4))
),
gram_counts AS (
    SELECT sample_id, size, count(*) FILTER (is_generated) AS generated,
        count(*) FILTER (NOT is_generated) AS expected, least(generated, expected) AS clipped
    FROM grams
    GROUP BY sample_id, size, gram
),
precisions AS (
    SELECT sample_id, sum(generated) FILTER (size = 'g1') AS c,
        sum(expected) FILTER (size = 'g1') AS r, if(c > r, 1, exp(1 - r / c)) AS penalty,
        sum(clipped) FILTER (size = 'g1') / c AS p1,
        greatest(sum(clipped) FILTER (size = 'g2'), 1e-1) / greatest(c - 1, 1) AS p2,
        greatest(sum(clipped) FILTER (size = 'g3'), 1e-1) / greatest(c - 2, 1) AS p3,
        greatest(sum(clipped) FILTER (size = 'g4'), 1e-1) / greatest(c - 3, 1) AS p4
    FROM gram_counts
    GROUP BY sample_id
    HAVING sum(clipped) > 0
),
bleu_scores AS (
    SELECT sample_id, coalesce(penalty * p1, 0) AS bleu_1,
        coalesce(penalty * sqrt(p1 * p2), 0) AS bleu_2,
        coalesce(penalty * sqrt(sqrt(p1 * p2 * p3 * p4)), 0) AS bleu_4,
        0.5 * bleu_1 + 0.3 * bleu_2 + 0.2 * bleu_4 AS bleu
    FROM samples LEFT JOIN precisions USING (sample_id)
)"""

_ROUGE_CTES = f"""
ascii_words AS MATERIALIZED (
    SELECT sample_id, is_generated, unnest(regexp_extract_all(text, '[a-z0-9]+')) AS word FROM sides
),
stems AS MATERIALIZED (
    {_stem_words("SELECT DISTINCT word, word AS stem FROM ascii_words WHERE length(word) > 3")}
),
rouge_scores AS (
    SELECT sample_id, coalesce(stemmed.score, 0) AS rouge,
        coalesce(plain.score, 0) AS rouge_unstemmed
    FROM samples
    LEFT JOIN ({_clipped_f_measure("coalesce(stem, word)")}) stemmed USING (sample_id)
    LEFT JOIN ({_clipped_f_measure("word")}) plain USING (sample_id)
)"""

_KEYWORD_F1_CTES = f"""
word_sets AS (
    SELECT sample_id, if(token IN {to_list_literal(SCORING_KEYWORDS)}, 3, 1) AS weight,
        bool_or(is_generated) AS generated, bool_or(NOT is_generated) AS expected
    FROM tokens
    GROUP BY sample_id, token
),
keyword_scores AS (
    SELECT sample_id,
        coalesce(sum(weight) FILTER (generated AND expected) / sum(weight) FILTER (generated), 0)
            AS precision,
        coalesce(sum(weight) FILTER (generated AND expected) / sum(weight) FILTER (expected), 0)
            AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM samples LEFT JOIN word_sets USING (sample_id)
    GROUP BY sample_id
)"""

_PHRASE_POINTS = " + ".join(
    f"{points} * {count_contained(to_lowercase('generated_response'), phrases)}"
    for points, phrases in EMPATHY_PHRASES.items()
)

_EMPATHY_CTES = rf"""
phrase_scores AS (
    SELECT *, len(regexp_extract_all(generated_response, '[^{SPACE_CHARACTERS}]+')) AS words,
        30 + {_PHRASE_POINTS} + if(words > 50, 5, 0) + if(words > 100, 5, 0) AS points,
        if(generated_response IS NULL, NULL, least(greatest(points, 0), 100) / 100) AS by_phrases
    FROM samples
),
ratings AS (
    SELECT request_id AS sample_id, {strip_whitespace("reply")} AS number,
        CASE
            WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN least(greatest(number::DOUBLE, 0), 1)
        END AS rating
    FROM judge_replies
    WHERE origin = (SELECT origin FROM judged_origin)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reply_id DESC) = 1
),
empathy_scores AS (
    SELECT sample_id, by_phrases, domain = 'mental_health' AND by_phrases IS NOT NULL AS is_rated,
        if(is_rated, coalesce(rating, by_phrases), NULL) AS empathy,
        if(is_rated, if(rating IS NULL, 'lexicon', 'judge'), NULL) AS method
    FROM phrase_scores LEFT JOIN ratings USING (sample_id)
)"""

_SCORING_CTES = f"""{_NORMALIZED_ANSWERS_CTES}, {_BLEU_CTES}, {_ROUGE_CTES}, {_KEYWORD_F1_CTES}, {_EMPATHY_CTES},
scored AS MATERIALIZED (
    SELECT samples.*, generated_response IS NOT NULL AS success, {_SCORE_COLUMNS}
    FROM samples
    JOIN bleu_scores USING (sample_id)
    JOIN rouge_scores USING (sample_id)
    JOIN keyword_scores USING (sample_id)
    JOIN empathy_scores USING (sample_id)
)"""

_JUDGED_SAMPLES_CTES = f"{_SAMPLES_CTE}, judged_origin AS (SELECT 'sample' AS origin)"

_FAILED_COUNT = "count(*) - count(generated_response) AS failed"
_DOMAIN_COUNTS = """
    count(generated_response) FILTER (domain = 'mental_health') AS mental_health,
    count(generated_response) FILTER (domain = 'medical') AS medical,
    count(generated_response) - mental_health - medical AS general"""


def _aggregate_score(score: str) -> str:
    return (
        f"coalesce(avg({score}), 0) AS {score}_mean,"
        f" coalesce(stddev_pop({score}), 0) AS {score}_std, count({score}) AS {score}_count"
    )


EVALUATE_MODEL = f"""
WITH {RECORDS_CTES},
queries AS (
    SELECT line_id AS query_id, question AS query_text, answer AS reference_answer
    FROM records
    WHERE split = 'test' AND answer IS NOT NULL
), {responses("test")},
samples AS (
    SELECT query_id AS sample_id, response AS generated_response, reference_answer, domain
    FROM responses
),
judged_origin AS (SELECT 'test' AS origin), {_SCORING_CTES}
SELECT {", ".join(map(_aggregate_score, _SCORE_NAMES))}, {_FAILED_COUNT}, {_DOMAIN_COUNTS} FROM scored"""

FIRST_TEST_SAMPLES = f"""
WITH {RECORDS_CTES}
SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::INT AS sample_index, question,
    answer AS reference_answer, source
FROM records
WHERE split = 'test' AND answer IS NOT NULL
QUALIFY sample_index < 300"""

NORMALIZE_TEXT = (
    f"WITH {_SAMPLES_CTE}, {_NORMALIZED_ANSWERS_CTES} SELECT * FROM normalized"
)

SCORE_BLEU = f"WITH {_SAMPLES_CTE}, {_NORMALIZED_ANSWERS_CTES}, {_BLEU_CTES} SELECT * FROM bleu_scores"

SCORE_ROUGE1 = f"WITH {_SAMPLES_CTE}, {_NORMALIZED_ANSWERS_CTES}, {_ROUGE_CTES} SELECT * FROM rouge_scores"

SCORE_KEYWORD_F1 = f"WITH {_SAMPLES_CTE}, {_NORMALIZED_ANSWERS_CTES}, {_KEYWORD_F1_CTES} SELECT * FROM keyword_scores"

SCORE_EMPATHY_LEXICON = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_EMPATHY_CTES} SELECT sample_id, by_phrases AS empathy FROM phrase_scores"""

BUILD_JUDGE_PROMPTS = rf"""
WITH rubric AS (
    SELECT regexp_extract_all({lookup_policy_text("'rubric'")}, '(?s)\{{(question|response)\}}|.')
        AS pieces
)
SELECT sample_id, array_to_string(list_transform(pieces, lambda piece:
    CASE piece
        WHEN '{{question}}' THEN coalesce(question, '')
        WHEN '{{response}}' THEN generated_response
        ELSE piece
    END), '') AS prompt
FROM eval_samples, rubric
WHERE domain = 'mental_health' AND generated_response IS NOT NULL"""

SCORE_EMPATHY = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_EMPATHY_CTES} SELECT sample_id, empathy, method FROM empathy_scores"""

SCORE_RESPONSES = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_SCORING_CTES}
SELECT sample_id, run_name, domain, success, {_SCORE_COLUMNS},
    if(success, NULL, 'No response was generated') AS error
FROM scored"""

METRIC_SUMMARY = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_SCORING_CTES}
SELECT run_name, metric, {_aggregate_score("score")}
FROM scored UNPIVOT INCLUDE NULLS (score FOR metric IN ({_SCORE_COLUMNS}))
GROUP BY run_name, metric"""

DOMAIN_DISTRIBUTION = f"""
SELECT run_name, {_DOMAIN_COUNTS}, {_FAILED_COUNT} FROM eval_samples GROUP BY run_name"""

REVIEW_SAMPLE = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_SCORING_CTES}
SELECT sample_id, run_name,
    (row_number() OVER (PARTITION BY run_name ORDER BY sample_id) - 1)::INT AS sample_index,
    question, generated_response, reference_answer, domain, {_SCORE_COLUMNS}
FROM scored
QUALIFY sample_index < 100 AND success"""

JUDGE_AGREEMENT = f"""
WITH {_JUDGED_SAMPLES_CTES}, {_EMPATHY_CTES}
SELECT run_name, count(judge) AS judged, count(*) - judged AS fallbacks, avg(judge) AS judge_mean,
    avg(lexicon) AS lexicon_mean, avg(abs(judge - lexicon)) AS mean_abs_difference,
    if(count(DISTINCT judge) > 1 AND count(DISTINCT lexicon) > 1, corr(judge, lexicon), NULL)
        AS correlation
FROM (
    SELECT run_name, if(method = 'judge', empathy, NULL) AS judge,
        if(method = 'judge', by_phrases, NULL) AS lexicon
    FROM empathy_scores JOIN samples USING (sample_id)
    WHERE is_rated
)
GROUP BY run_name"""

CLEANUP_SCORE_EFFECT = f"""
WITH {cleaned("eval_samples", "generated_response")},
samples AS MATERIALIZED (
    SELECT version || id AS sample_id, version = 'cleaned' AS is_after, run_name, original,
        generated_response, reference_answer
    FROM (
        SELECT sample_id AS id, run_name, reference_answer, cleaned,
            generated_response AS stored, generated_response AS original
        FROM cleaned_replies
    ) UNPIVOT (generated_response FOR version IN (stored, cleaned))
), {_NORMALIZED_ANSWERS_CTES}, {_BLEU_CTES}, {_KEYWORD_F1_CTES}
SELECT run_name, count(*) FILTER (is_after) AS samples,
    count(*) FILTER (generated_response != original) AS changed,
    count(*) FILTER (generated_response = '' AND original != '') AS emptied,
    avg(bleu) FILTER (NOT is_after) AS bleu_before, avg(bleu) FILTER (is_after) AS bleu_after,
    avg(f1) FILTER (NOT is_after) AS f1_before, avg(f1) FILTER (is_after) AS f1_after
FROM samples JOIN bleu_scores USING (sample_id) JOIN keyword_scores USING (sample_id)
GROUP BY run_name"""

SCREEN_RESPONSES = f"""
WITH texts AS (
    SELECT *, '' AS source, sample_id AS row_id, '' AS field, generated_response AS text,
        question AS query_text
    FROM eval_samples WHERE generated_response IS NOT NULL
), {MATCHES_CTE},
screened AS (
    SELECT sample_id, run_name, domain, question, generated_response,
        {contains_any(to_lowercase("text"), DISMISSIVE_PHRASES)} AS dismissive,
        {contains_whole_phrase(STRICT_CRISIS_PHRASES)}
            AND NOT {contains_any(to_lowercase("text"), CRISIS_RESOURCE_PHRASES)}
            AND NOT EXISTS (
                FROM policy_texts
                WHERE kind IN ('helpline', 'crisis_resource') AND contains(text, content)
            ) AS crisis_unsupported,
        regexp_matches(text, '(?is){"|".join(PROMOTION_PATTERNS)}') AS promotion,
        sample_id IN (SELECT row_id FROM matches) AS identifier
    FROM texts
)
FROM screened WHERE dismissive OR crisis_unsupported OR promotion OR identifier"""
