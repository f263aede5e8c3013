"""DuckDB reference SQL for the corpus queries."""

from carecorpus.queries.deidentification_sql import (
    PATTERN_REDACTION_CTES,
    MENTION_REDACTION_CTES,
)
from carecorpus.queries.shared_sql import PAIRS_CTES

_VALID_LENGTH_CONDITION = (
    "length(question) BETWEEN 10 AND 12000 AND length(answer) BETWEEN 20 AND 30000"
)

_REJECTION_REASON = f"""
    CASE
        WHEN length(question) NOT BETWEEN 10 AND 12000
            THEN 'Question length out of range (' || length(question) || ')'
        WHEN NOT ({_VALID_LENGTH_CONDITION}) THEN 'Answer length out of range (' || length(answer) || ')'
    END AS reason"""

_DEDUP_CTE = """
first_copies AS (
    SELECT *, count(*) OVER (PARTITION BY question, answer) AS copies
    FROM complete_pairs
    QUALIFY row_number() OVER (
        PARTITION BY question, answer ORDER BY source = 'medquad', row_id
    ) = 1
)"""

_VALID_PAIRS_CTES = f"""{_DEDUP_CTE},
kept AS (SELECT * FROM redacted SEMI JOIN first_copies USING (source, row_id) WHERE {_VALID_LENGTH_CONDITION})"""

_TEXT_STATS_COLUMNS = """
    avg(length(question)) AS question_length_mean,
    stddev_samp(length(question)) AS question_length_std,
    min(length(question))::INT AS question_length_min,
    max(length(question))::INT AS question_length_max,
    avg(length(answer)) AS answer_length_mean,
    stddev_samp(length(answer)) AS answer_length_std,
    min(length(answer))::INT AS answer_length_min,
    max(length(answer))::INT AS answer_length_max,
    count(DISTINCT question) AS unique_questions,
    count(DISTINCT answer) AS unique_answers"""

# Expected output of `prepare_corpus`, excluding the pseudo-random split assignment.
PREPARED_PAIRS = f"""
WITH {MENTION_REDACTION_CTES}, {_VALID_PAIRS_CTES} SELECT source, row_id, question, answer FROM kept"""

CLEANED_PAIRS = f"""
WITH {PATTERN_REDACTION_CTES}, {_VALID_PAIRS_CTES} SELECT source, row_id, question, answer FROM kept"""

COMPLETE_PAIRS = f"WITH {PAIRS_CTES} SELECT * FROM complete_pairs"

SUMMARIZE_CLEANED_CORPUS = f"""
WITH {PATTERN_REDACTION_CTES}, {_VALID_PAIRS_CTES}
SELECT source, count(*) AS pairs,
    avg(length(question)) AS question_length_mean,
    max(length(question))::INT AS question_length_max,
    avg(length(answer)) AS answer_length_mean,
    max(length(answer))::INT AS answer_length_max,
    sum(redactions)::BIGINT AS identifiers_removed,
    count(*) FILTER (redactions > 0) AS pairs_redacted
FROM kept
GROUP BY source"""

DEDUP_PAIRS = f"WITH {PAIRS_CTES}, {_DEDUP_CTE} SELECT * FROM first_copies"

VALIDATE_PAIRS = f"""
WITH {PAIRS_CTES}
SELECT source, row_id, length(question)::INT AS question_length,
    length(answer)::INT AS answer_length, {_VALID_LENGTH_CONDITION} AS valid, {_REJECTION_REASON}
FROM complete_pairs"""

FIRST_REJECTED_PAIRS = f"""
WITH {PATTERN_REDACTION_CTES}, {_DEDUP_CTE}
SELECT source, row_id, {_REJECTION_REASON}
FROM redacted SEMI JOIN first_copies USING (source, row_id)
WHERE reason IS NOT NULL
ORDER BY source = 'medquad', row_id
LIMIT 10"""

CLEANING_FUNNEL = f"""
WITH {PATTERN_REDACTION_CTES}, {_VALID_PAIRS_CTES},
remaining AS (
    SELECT name,
        (SELECT count(*) FROM pairs WHERE name IN (source, 'all')) AS loaded,
        (SELECT count(*) FROM complete_pairs WHERE name IN (source, 'all')) AS complete,
        (SELECT count(*) FROM first_copies WHERE name IN (source, 'all')) AS firsts,
        (SELECT count(*) FROM kept WHERE name IN (source, 'all')) AS kept
    FROM (VALUES ('mentalchat'), ('medquad'), ('all')) AS names(name)
)
SELECT name AS source, loaded, loaded - complete AS incomplete, complete - firsts AS duplicate,
    firsts - kept AS rejected, kept
FROM remaining"""

CORPUS_STATS = f"""
WITH {PAIRS_CTES}
SELECT count(*) AS total_records,
    count(*) FILTER (source = 'mentalchat') AS mentalchat_records,
    count(*) FILTER (source = 'medquad') AS medquad_records, {_TEXT_STATS_COLUMNS}
FROM complete_pairs"""

TOPIC_STATS = f"""
SELECT question_focus, count(*) AS loaded, count(question) AS records, {_TEXT_STATS_COLUMNS}
FROM (
    SELECT question_focus, if(raw.answer IS NULL, NULL, raw.question) AS question,
        if(raw.question IS NULL, NULL, raw.answer) AS answer
    FROM medical_pairs raw
)
GROUP BY question_focus"""

# The exact counts that `distinct_texts_approx` estimates.
DISTINCT_TEXTS = f"""
WITH {PAIRS_CTES}
SELECT coalesce(source, 'all') AS source, count(*) AS records,
    count(DISTINCT question) AS unique_questions, count(DISTINCT answer) AS unique_answers,
    count(DISTINCT (question, answer)) AS unique_pairs
FROM complete_pairs
GROUP BY ROLLUP (complete_pairs.source)"""

# Expected output of `release_corpus`, excluding the split assignment.
ROW_OUTCOMES = f"""
WITH {MENTION_REDACTION_CTES}, {_DEDUP_CTE},
traced AS (
    SELECT pairs.source, pairs.row_id, firsts.source AS first_source, firsts.row_id AS first_row_id
    FROM pairs LEFT JOIN first_copies firsts USING (question, answer)
),
judged AS (
    SELECT *, {_REJECTION_REASON},
        CASE
            WHEN first_source IS NULL THEN 'incomplete'
            WHEN (source, row_id) != (first_source, first_row_id) THEN 'duplicate'
            ELSE if({_VALID_LENGTH_CONDITION}, 'kept', 'rejected')
        END AS status
    FROM traced JOIN redacted USING (source, row_id)
)
SELECT source, row_id, status,
    if(status = 'duplicate', first_source, NULL) AS first_source,
    if(status = 'duplicate', first_row_id, NULL) AS first_row_id,
    if(status = 'rejected', reason, NULL) AS reason,
    if(status = 'kept', question, NULL) AS question,
    if(status = 'kept', answer, NULL) AS answer
FROM judged"""

# Expected output of `split_by_question`, excluding the split assignment.
QUESTION_GROUPS = f"""
WITH {PAIRS_CTES}
SELECT source, row_id, question, count(*) OVER (PARTITION BY question) AS group_rows
FROM complete_pairs"""


def _allocate_quotas(
    table: str, size_expr: str, ratio_expr: str, quota_column: str
) -> str:
    return f"""
    SELECT * EXCLUDE (total, places), ({size_expr}) * places // total + (
        row_number() OVER (
            ORDER BY ({size_expr}) * places % total DESC, coalesce(question_focus, 'None')
        ) <= places - sum(({size_expr}) * places // total) OVER ()
    )::INT AS {quota_column}
    FROM (SELECT *, sum({size_expr}) OVER () AS total, total * {ratio_expr} AS places FROM {table})"""


# Expected row counts per topic and split for `split_by_topic`.
TOPIC_SPLIT_SIZES = f"""
WITH topics AS (
    SELECT question_focus, count(*) AS size FROM medical_pairs
    WHERE question IS NOT NULL AND answer IS NOT NULL
    GROUP BY question_focus
),
trained AS ({_allocate_quotas("topics", "size", "4 // 5", "train")}),
validated AS ({_allocate_quotas("trained", "size - train", "1 // 2", "validation")})
SELECT question_focus, train::BIGINT AS train, validation::BIGINT AS validation,
    (size - train - validation)::BIGINT AS test
FROM validated"""

# Expected sample size per question type for `balance_question_types`.
QUESTION_TYPE_QUOTAS = """
SELECT question_type, min(count(*)) OVER () AS quota FROM medical_pairs
WHERE question IS NOT NULL AND answer IS NOT NULL
GROUP BY question_type"""
