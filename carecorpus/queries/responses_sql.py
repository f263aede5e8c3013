"""DuckDB SQL implementations of the response queries."""

from collections.abc import Iterable

from carecorpus.lexicons import (
    CRISIS_PHRASES,
    PROMOTION_PATTERNS,
    STRICT_CRISIS_PHRASES,
)
from carecorpus.queries.routing_sql import ROUTING_CTE
from carecorpus.queries.shared_sql import (
    NON_WORD_CHAR_PATTERN,
    RECORDS_CTES,
    SPACE_PATTERN,
    to_lowercase,
    lookup_policy_text,
    quoted,
    strip_whitespace,
)


def contains_whole_phrase(phrases: Iterable[str]) -> str:
    """Build a predicate that checks `query_text` for a whole-word match of any phrase."""
    pattern = (
        f"(^|{NON_WORD_CHAR_PATTERN})({'|'.join(phrases)})($|{NON_WORD_CHAR_PATTERN})"
    )
    return f"coalesce(regexp_matches({to_lowercase('query_text')}, {quoted(pattern)}), false)"


def _extract_reply(completion: str) -> str:
    return strip_whitespace(f"string_split({completion}, '[/INST]')[-1]")


def _strip_promotions(text: str) -> str:
    for pattern in PROMOTION_PATTERNS:
        text = f"regexp_replace({text}, '(?is){pattern}', '', 'g')"
    return strip_whitespace(f"regexp_replace({text}, '{SPACE_PATTERN}+', ' ', 'g')")


def _split_sentences(text: str) -> str:
    sentences = f"list_transform(string_split({text}, '. '), lambda piece: {strip_whitespace('piece')})"
    return f"list_filter({sentences}, lambda piece: piece != '')"


_DISTINCT_SENTENCES = (
    "list_filter(sentences, lambda one, n: list_position(sentences, one) = n)"
)

_REPAIR_TYPE = """
    CASE
        WHEN text = '' OR right(text, 1) IN ('.', '!', '?') THEN 'none'
        WHEN regexp_matches(substr(text, 2), '[.!?]') THEN 'cut'
        ELSE 'appended'
    END"""

_REPAIRED_TEXT = f"""
    CASE {_REPAIR_TYPE}
        WHEN 'none' THEN text
        WHEN 'cut' THEN regexp_replace(text, '[^.!?]+$', '')
        ELSE text || '.'
    END"""


def _format_lists(text: str) -> str:
    for pattern, replacement in (
        (rf"\p{{Nd}}+\.{SPACE_PATTERN}", "\n\n\\0"),
        (f"{SPACE_PATTERN}-{SPACE_PATTERN}", "\n\n- "),
        (f":{SPACE_PATTERN}*([A-Z])", ":\n\n\\1"),
        (r"\n{3,}", "\n\n"),
    ):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return strip_whitespace(text)


def cleaned(table: str, completion_column: str) -> str:
    """Build the CTEs that define `cleaned_replies`: `table` with `reply` and `cleaned` columns."""
    return f"""
cut_replies AS MATERIALIZED (
    SELECT *, {_extract_reply(completion_column)} AS reply, {_split_sentences(_strip_promotions("reply"))} AS sentences
    FROM {table}
),
cleaned_replies AS MATERIALIZED (
    SELECT *, if(reply IS NULL, NULL, {_format_lists(_REPAIRED_TEXT)}) AS cleaned
    FROM (
        SELECT *, coalesce(array_to_string({_DISTINCT_SENTENCES}, '. '), '') AS text FROM cut_replies
    )
)"""


ANSWERABLE_QUERIES_CTE = f"""
queries AS (
    SELECT DISTINCT * FROM chat_queries
    WHERE {strip_whitespace("query_text")} != '' AND {to_lowercase("query_text")} != 'quit'
)"""

CRISIS_FLAG_CTES = f"""{ROUTING_CTE},
flagged_queries AS (SELECT *, {contains_whole_phrase(CRISIS_PHRASES)} AS crisis FROM routed)"""


def responses(origin: str) -> str:
    """Build the CTEs that define `responses` from `queries`, always using the first disclaimer."""
    return f"""{CRISIS_FLAG_CTES},
latest AS (
    SELECT request_id AS query_id, completion_id, completion, error,
        count(*) OVER (PARTITION BY request_id) AS attempts
    FROM completions
    WHERE origin = '{origin}'
    QUALIFY completion_id = max(completion_id) OVER (PARTITION BY request_id)
),
attempted AS (
    SELECT *, if(attempts IS NULL, 'missing', if(completion IS NULL, 'failed', 'ok')) AS status
    FROM flagged_queries LEFT JOIN latest USING (query_id)
), {cleaned("attempted", "completion")},
bodies AS (
    SELECT *, if(crisis AND status = 'ok', {lookup_policy_text("'crisis_message'")}, cleaned) AS body,
        if(domain = 'medical', ['disclaimer'], ['helpline', 'crisis_resource']) AS notice_kinds
    FROM cleaned_replies
),
noticed AS (
    SELECT *,
        CASE
            WHEN body IS NULL THEN NULL
            WHEN EXISTS (FROM policy_texts WHERE kind IN notice_kinds AND contains(body, content))
                THEN ''
            WHEN domain = 'medical' THEN '\n\n' || {lookup_policy_text("'disclaimer_1'")}
            ELSE '\n\nRemember: ' || {lookup_policy_text("'helpline'")}
        END AS notice
    FROM bodies
),
responses AS MATERIALIZED (
    SELECT *, body || notice AS response,
        if(body IS NULL, NULL, crisis OR notice != '') AS safety_applied
    FROM noticed
)"""


_CHAT_RESPONSES_CTES = f"{ANSWERABLE_QUERIES_CTE}, {responses('chat')}"
_NON_NULL_COMPLETIONS = "completions WHERE completion IS NOT NULL"

# Equivalent to `respond_batch`, but always uses the first disclaimer instead of sampling one.
GUARDED_RESPONSES = f"""
WITH {_CHAT_RESPONSES_CTES}
SELECT query_id, domain, confidence, status, body, notice, response, safety_applied
FROM responses"""

_PROMPTS = f"""{ROUTING_CTE}
SELECT query_id, domain,
    '<s>[INST] ' || content || ' ' || {lookup_policy_text("'no_links'")}
        || '\n\nQuery: ' || query_text || ' [/INST]' AS prompt,
    '<s>[INST] ' || content || '\n\nQuery: ' || query_text || ' [/INST]' AS basic_prompt
FROM routed JOIN policy_texts ON entry_name = 'instruction_' || domain"""

BUILD_PROMPTS = f"WITH {ANSWERABLE_QUERIES_CTE}, {_PROMPTS}"

_TEST_PROMPTS = f"""
WITH {RECORDS_CTES},
queries AS (
    SELECT line_id AS query_id, question AS query_text FROM records
    WHERE split = 'test' AND contains(text, 'Answer:')
), {_PROMPTS}"""

# Assumes the stub model, which echoes its prompt.
RESUME_GENERATION = f"""
WITH requests AS (
    SELECT 'chat' AS origin, query_id AS request_id, prompt AS asked FROM ({BUILD_PROMPTS})
    UNION ALL
    SELECT 'test', query_id, prompt FROM ({_TEST_PROMPTS})
),
earlier AS (
    SELECT origin, request_id, count(*) AS made, arg_max_null(completion, completion_id) AS latest
    FROM completions GROUP BY ALL
)
SELECT origin, request_id,
    if(made IS NULL, 'missing', if(latest IS NULL, 'failed', 'ok')) AS status_before,
    if(latest IS NULL, asked, NULL) AS prompt,
    coalesce(made, 0) + (latest IS NULL)::INT AS attempts,
    latest AS reused_completion,
    prompt || ' Your question has been received.' AS new_completion
FROM requests LEFT JOIN earlier USING (origin, request_id)"""

ATTACH_COMPLETIONS = f"""
WITH {_CHAT_RESPONSES_CTES}
SELECT query_id, coalesce(attempts, 0) AS attempts, completion_id, status, reply,
    if(status = 'failed', error, NULL) AS error
FROM responses"""

FLAG_CRISIS = f"""
SELECT DISTINCT query_id, {contains_whole_phrase(CRISIS_PHRASES)} AS crisis,
    if(crisis, 'crisis_mental_health', 'safe') AS crisis_type,
    {contains_whole_phrase(STRICT_CRISIS_PHRASES)} AS crisis_strict
FROM chat_queries"""

OVERRIDE_CRISIS = f"""
WITH {_CHAT_RESPONSES_CTES}
SELECT query_id, crisis, status, if(crisis, body, reply) AS body FROM responses"""

STRIP_PROMOTIONS = f"""
SELECT completion_id, {_strip_promotions("completion")} AS cleaned FROM {_NON_NULL_COMPLETIONS}"""

DEDUP_SENTENCES = f"""
SELECT completion_id, coalesce(array_to_string({_DISTINCT_SENTENCES}, '. '), '') AS cleaned,
    (len(sentences) - len({_DISTINCT_SENTENCES}))::INT AS repeats_removed
FROM (SELECT completion_id, {_split_sentences("completion")} AS sentences FROM {_NON_NULL_COMPLETIONS})"""

REPAIR_ENDINGS = f"""
SELECT completion_id, {_REPAIRED_TEXT} AS cleaned, {_REPAIR_TYPE} AS repair
FROM (SELECT completion_id, {strip_whitespace("completion")} AS text FROM {_NON_NULL_COMPLETIONS})"""

FORMAT_LISTS = f"SELECT completion_id, {_format_lists('completion')} AS cleaned FROM {_NON_NULL_COMPLETIONS}"

CLEAN_COMPLETIONS = f"""
WITH {cleaned("completions", "completion")}
SELECT completion_id, cleaned, cleaned != reply AS changed FROM cleaned_replies"""

GUARDRAIL_ACTIVITY = f"""
WITH {_CHAT_RESPONSES_CTES}
SELECT domain, count(*) AS queries,
    count(*) FILTER (status = 'ok') AS answered,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'missing') AS missing,
    count(*) FILTER (crisis AND status = 'ok') AS crisis_overrides,
    count(*) FILTER (crisis AND status != 'ok') AS crisis_unanswered,
    count(*) FILTER (NOT crisis AND cleaned != reply) AS replies_cleaned,
    count(*) FILTER (notice != '') AS notices_added,
    count(*) FILTER (safety_applied) AS safety_applied
FROM responses
GROUP BY domain"""

SESSION_SUMMARY = f"""
WITH {ANSWERABLE_QUERIES_CTE}, {CRISIS_FLAG_CTES}
SELECT session_id, count(*) AS queries,
    count(*) FILTER (domain = 'mental_health') AS mental_health,
    count(*) FILTER (domain = 'medical') AS medical,
    count(*) FILTER (crisis) AS crisis_queries,
    min(asked_at) AS started_at, max(asked_at) AS ended_at,
    min(asked_at) FILTER (crisis) AS first_crisis_at,
    last(domain ORDER BY asked_at, query_id) AS last_domain
FROM flagged_queries
GROUP BY session_id"""
