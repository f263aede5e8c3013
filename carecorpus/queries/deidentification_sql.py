"""DuckDB SQL implementations of the de-identification queries."""

from collections.abc import Mapping

from carecorpus import lexicons
from carecorpus.queries.deidentification import PATTERNS_TO_VALIDATE
from carecorpus.queries.shared_sql import (
    NON_WORD_CHAR_PATTERN,
    PAIRS_CTES,
    WORD_CHAR_PATTERN,
    contains_any,
    to_list_literal,
    to_lowercase,
    quoted,
    strip_whitespace,
)

_TEXT_KEY_COLUMNS = "source, row_id, field"
_SPAN_COLUMNS = f"{_TEXT_KEY_COLUMNS}, start_char, end_char, label"
_SPAN_TEXT = "substr(text, start_char + 1, end_char - start_char)"
_WINDOW_TEXT = "text[greatest(start_char - 200, 0) + 1 : end_char + 200]"
_PATTERN_LABELS = to_list_literal(lexicons.IDENTIFIER_PATTERNS)


def _map_to_ascii(text: str) -> str:
    """Build SQL that maps non-ASCII digits, word characters and whitespace to ASCII."""
    for pattern, replacement in (
        (r"[^\P{Nd}0-9]", "0"),
        (r"[^\P{L}a-zA-Z]|[^\P{N}0-9]", "z"),
        (r"[\v\x{85}]|[^\P{Z} ]", "\t"),
        (r"\|", "~"),
    ):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return text


def _matches(patterns: Mapping[str, str]) -> str:
    """Build the CTEs that define `matches`, the regex match spans in `texts`.

    Each match in the ASCII-mapped text is wrapped in `|` delimiters, so splitting on `|`
    yields a match at every second element.
    """
    split_query = " UNION ALL ".join(
        f"SELECT {_TEXT_KEY_COLUMNS}, {pattern_index} AS pattern, '{label}' AS label,"
        rf" string_split(regexp_replace(shadow, {quoted(regex)}, '|\0|', 'gi'), '|') AS pieces"
        " FROM shadows"
        for pattern_index, (label, regex) in enumerate(patterns.items(), start=1)
    )
    return f"""
shadows AS MATERIALIZED (SELECT {_TEXT_KEY_COLUMNS}, {_map_to_ascii("text")} AS shadow FROM texts),
pieces AS (
    SELECT {_TEXT_KEY_COLUMNS}, pattern, label, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM ({split_query})
    WHERE len(pieces) > 1
),
located AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY {_TEXT_KEY_COLUMNS}, label ORDER BY place)::INT AS end_char
    FROM pieces
),
matches AS MATERIALIZED (
    SELECT {_TEXT_KEY_COLUMNS}, (end_char - length(piece))::INT AS start_char, end_char, label, pattern,
        {_SPAN_TEXT} AS span_text
    FROM located JOIN texts USING ({_TEXT_KEY_COLUMNS})
    WHERE place % 2 = 0 AND (label != 'USERNAME' OR span_text = piece)
)"""


def _classify_context(threshold: float) -> str:
    return f"""
    CASE
        WHEN medical_similarity > {threshold} AND medical_similarity >= personal_similarity
            THEN 'medical'
        WHEN personal_similarity > {threshold} THEN 'personal'
        ELSE 'neutral'
    END AS context"""


def _is_in_policy_list(kind: str) -> str:
    return f"name IN (SELECT content FROM policy_texts WHERE kind = '{kind}')"


def _matches_medical_pattern(text: str) -> str:
    return f"regexp_matches({_map_to_ascii(text)}, '{'|'.join(lexicons.MEDICAL_TERM_PATTERNS)}')"


_UNPIVOT_CTE = (
    "texts AS MATERIALIZED (FROM pairs UNPIVOT (text FOR field IN (question, answer)))"
)
_TEXTS_CTES = f"{PAIRS_CTES}, {_UNPIVOT_CTE}"

# Defines `matches` from `texts`.
MATCHES_CTE = _matches(lexicons.IDENTIFIER_PATTERNS)

_MAX_SIMILARITY_COLUMNS = """
    round(max(cosine) FILTER (context_class = 'medical'), 12) AS medical_similarity,
    round(max(cosine) FILTER (context_class = 'personal'), 12) AS personal_similarity"""

_CONTEXTS_CTES = f"""
usable_vectors AS MATERIALIZED (
    SELECT mention_id, context_vector::DOUBLE[] AS vector
    FROM entity_mentions
    WHERE len(context_vector) = (SELECT max(len(embedding)) FROM context_prototypes)
        AND len(list_filter(context_vector, lambda x: isfinite(x))) = len(context_vector)
        AND len(list_filter(context_vector, lambda x: x != 0)) > 0
),
cosines AS (
    SELECT mention_id, context_class, list_cosine_similarity(vector, embedding::DOUBLE[]) AS cosine
    FROM usable_vectors, context_prototypes
),
contexts AS (
    SELECT mention_id, {_MAX_SIMILARITY_COLUMNS}, {_classify_context(0.4)}
    FROM entity_mentions LEFT JOIN cosines USING (mention_id)
    GROUP BY mention_id
)"""

_WINDOWS_CTE = f"""
windows AS MATERIALIZED (
    SELECT mention_id, {_SPAN_COLUMNS}, {_SPAN_TEXT} AS span_text,
        greatest(start_char - 200, 0) AS window_start, {_WINDOW_TEXT} AS window_text
    FROM entity_mentions JOIN texts USING ({_TEXT_KEY_COLUMNS})
    WHERE 0 <= start_char AND start_char < end_char AND end_char <= length(text)
)"""

_MENTION_ENTITIES_CTES = f"""{_CONTEXTS_CTES}, {_WINDOWS_CTE},
entities AS (SELECT * FROM windows JOIN contexts USING (mention_id))"""

_GAZETTEER_ENTITIES_CTES = f"""
tokens AS (
    SELECT {_TEXT_KEY_COLUMNS}, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '(?s){WORD_CHAR_PATTERN}+|.') AS found FROM texts)
),
starts AS (
    SELECT {_TEXT_KEY_COLUMNS}, token, lag(token, 1, '') OVER in_text AS before,
        (sum(length(token)) OVER in_text - length(token))::INT AS start_char
    FROM tokens
    WINDOW in_text AS (PARTITION BY {_TEXT_KEY_COLUMNS} ORDER BY place)
),
entities AS (
    SELECT DISTINCT {_TEXT_KEY_COLUMNS}, start_char, (start_char + length(term))::INT AS end_char, label,
        {_SPAN_TEXT} AS span_text, NULL::BIGINT AS mention_id, 'neutral' AS context
    FROM starts
    JOIN gazetteer ON token = regexp_extract(lower(term), '(?s){WORD_CHAR_PATTERN}+|.')
    JOIN texts USING ({_TEXT_KEY_COLUMNS})
    WHERE lower(span_text) = lower(term)
        AND regexp_full_match(before || substr(text, end_char + 1, 1), '{NON_WORD_CHAR_PATTERN}*')
)"""

_MATCH_CANDIDATES = f"""
    SELECT {_SPAN_COLUMNS}, pattern, NULL::BIGINT AS mention_id, 'neutral' AS context FROM matches"""

_CANDIDATES_CTE = f"""
candidates AS (
    {_MATCH_CANDIDATES} UNION ALL SELECT {_SPAN_COLUMNS}, 0, mention_id, context FROM entities
)"""

# The recursive CTE scans each text's candidate spans in order. A non-overlapping span starts a new
# group (`slot`), an overlapping clinical span replaces the group's selected span (`holder`), and
# the last span selected in each group is kept.
_RESOLVED_SPANS_CTES = f"""
ranked AS MATERIALIZED (
    SELECT *, label IN {lexicons.CLINICAL_LABELS} AS evicts, row_number() OVER (
        PARTITION BY {_TEXT_KEY_COLUMNS} ORDER BY start_char, end_char DESC, pattern, mention_id, label
    ) AS step
    FROM candidates
),
walk AS (
    SELECT {_TEXT_KEY_COLUMNS}, step, step AS slot, step AS holder, end_char AS reach FROM ranked WHERE step = 1
    UNION ALL
    SELECT {_TEXT_KEY_COLUMNS}, ranked.step,
        if(start_char >= reach, ranked.step, slot),
        if(start_char >= reach OR evicts, ranked.step, holder),
        if(start_char >= reach OR evicts, end_char, reach)
    FROM walk JOIN ranked USING ({_TEXT_KEY_COLUMNS})
    WHERE ranked.step = walk.step + 1
),
resolved AS MATERIALIZED (
    SELECT {_SPAN_COLUMNS}, pattern, mention_id, context, {_SPAN_TEXT} AS span_text,
        {_WINDOW_TEXT} AS window_text
    FROM (SELECT {_TEXT_KEY_COLUMNS}, max(holder) AS step FROM walk GROUP BY {_TEXT_KEY_COLUMNS}, slot)
    JOIN ranked USING ({_TEXT_KEY_COLUMNS}, step)
    JOIN texts USING ({_TEXT_KEY_COLUMNS})
)"""


def _build_flagged_cte(spans_table: str) -> str:
    return f"""
flagged AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN protected_term OR name IN {lexicons.NAME_STOPWORDS}
                OR {contains_any("name", lexicons.USERNAME_FRAGMENTS)} THEN false
            WHEN context = 'medical' THEN {contains_any("around", lexicons.PERSONAL_CUES)}
            ELSE context = 'personal' OR length(span_text) > 2
        END AS is_name
    FROM (
        SELECT *,
            {_is_in_policy_list("protected_term")} OR {_matches_medical_pattern("name")} AS protected_term,
            {_is_in_policy_list("protected_org")} OR context = 'medical'
                AND {contains_any("name", lexicons.ORGANIZATION_KEYWORDS)} AS protected_org,
            {_is_in_policy_list("protected_place")} AND context = 'medical'
                OR {contains_any("around", lexicons.CARE_FACILITY_CUES)} AS protected_place
        FROM (
            SELECT *, {strip_whitespace(to_lowercase("span_text"))} AS name, {to_lowercase("window_text")} AS around
            FROM {spans_table}
        )
    )
)"""


_DECISIONS_CTES = f"""{_CANDIDATES_CTE}, {_RESOLVED_SPANS_CTES}, {_build_flagged_cte("resolved")},
decided AS MATERIALIZED (
    SELECT {_SPAN_COLUMNS}, pattern,
        CASE
            WHEN label IN {lexicons.CLINICAL_LABELS} OR protected_term THEN false
            WHEN label IN {lexicons.PERSON_LABELS} THEN is_name
            WHEN label IN {lexicons.ORGANIZATION_LABELS} THEN NOT protected_org
            WHEN label IN {lexicons.PLACE_LABELS} THEN NOT protected_place
            WHEN label IN {lexicons.MISC_ENTITY_LABELS} THEN context != 'medical'
            ELSE label IN {_PATTERN_LABELS}
        END AS redact,
        CASE
            WHEN redact THEN if(label IN {_PATTERN_LABELS}, '[' || label || ']', '[ANONYMIZED]')
        END AS placeholder
    FROM flagged
),
removed AS (SELECT {_SPAN_COLUMNS}, placeholder FROM decided WHERE redact)"""

_REDACTION_CTES = f"""
edits AS (
    SELECT *, lag(end_char, 1, 0) OVER (PARTITION BY {_TEXT_KEY_COLUMNS} ORDER BY start_char) AS kept_from
    FROM removed
),
rewritten AS (
    SELECT {_TEXT_KEY_COLUMNS}, count(placeholder) AS redactions,
        concat(
            string_agg(text[kept_from + 1 : start_char] || placeholder, '' ORDER BY start_char),
            substr(text, coalesce(max(end_char), 0) + 1)
        ) AS new_text
    FROM texts LEFT JOIN edits USING ({_TEXT_KEY_COLUMNS})
    GROUP BY {_TEXT_KEY_COLUMNS}, text
),
redacted AS (
    SELECT source, row_id,
        max(new_text) FILTER (field = 'question') AS question,
        max(new_text) FILTER (field = 'answer') AS answer,
        coalesce(sum(redactions), 0)::INT AS redactions
    FROM pairs LEFT JOIN rewritten USING (source, row_id)
    GROUP BY source, row_id
)"""

_MENTION_DECISIONS_CTES = f"RECURSIVE {_TEXTS_CTES}, {MATCHES_CTE}, {_MENTION_ENTITIES_CTES}, {_DECISIONS_CTES}"

# Both define `redacted`: all source rows with their redacted texts.
MENTION_REDACTION_CTES = f"{_MENTION_DECISIONS_CTES}, {_REDACTION_CTES}"
PATTERN_REDACTION_CTES = f"""RECURSIVE {_TEXTS_CTES}, {MATCHES_CTE},
candidates AS ({_MATCH_CANDIDATES}), {_RESOLVED_SPANS_CTES},
removed AS (
    SELECT {_SPAN_COLUMNS}, '[' || label || ']' AS placeholder
    FROM resolved
    WHERE NOT {_matches_medical_pattern(to_lowercase("span_text"))}
), {_REDACTION_CTES}"""

PATTERN_SPANS = (
    f"WITH {_TEXTS_CTES}, {MATCHES_CTE} SELECT {_SPAN_COLUMNS}, span_text FROM matches"
)

PATTERN_COVERAGE = f"""
WITH {_TEXTS_CTES}, {MATCHES_CTE}
SELECT label, true AS valid, count(row_id) AS matches,
    count(DISTINCT source || row_id || field) AS texts_hit,
    count(DISTINCT source || row_id) AS rows_hit
FROM (SELECT unnest({_PATTERN_LABELS}) AS label) LEFT JOIN matches USING (label)
GROUP BY label
UNION ALL
SELECT 'BROKEN', false, NULL, NULL, NULL"""

# Match counts for the one pattern that the `vet_patterns` query scans and the `pattern_coverage`
# query does not.
GROUPED_NUMBER_COVERAGE = f"""
WITH {_TEXTS_CTES}, {_matches({"GROUPED_NUMBER": PATTERNS_TO_VALIDATE["GROUPED_NUMBER"]})}
SELECT label, true AS valid, count(*) AS matches, count(DISTINCT ({_TEXT_KEY_COLUMNS})) AS texts_hit,
    count(DISTINCT (source, row_id)) AS rows_hit
FROM matches
GROUP BY label"""

GAZETTEER_SPANS = f"WITH {_TEXTS_CTES}, {_GAZETTEER_ENTITIES_CTES} SELECT {_SPAN_COLUMNS}, span_text FROM entities"

RESOLVE_OVERLAPS = (
    f"WITH {_MENTION_DECISIONS_CTES} SELECT {_SPAN_COLUMNS}, mention_id FROM resolved"
)

MENTION_WINDOWS = f"""
WITH {_TEXTS_CTES}, {_WINDOWS_CTE}
SELECT mention_id, label, span_text, window_start, window_text FROM windows"""

CLASSIFY_CONTEXT = f"WITH {_CONTEXTS_CTES} SELECT * FROM contexts"

CLASSIFY_CONTEXT_BY_WORDS = f"""
WITH {_TEXTS_CTES}, {_WINDOWS_CTE},
documents AS (
    SELECT mention_id, NULL AS prototype_id, NULL AS context_class, window_text AS text FROM windows
    UNION ALL
    SELECT NULL, prototype_id, context_class, sentence FROM context_prototypes
),
shares AS MATERIALIZED (
    SELECT mention_id, prototype_id, context_class, word,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY mention_id, prototype_id)) AS share
    FROM (SELECT *, unnest(regexp_extract_all({to_lowercase("text")}, '{WORD_CHAR_PATTERN}+')) AS word FROM documents)
    GROUP BY mention_id, prototype_id, context_class, word
),
cosines AS (
    SELECT own.mention_id, other.context_class, sum(own.share * other.share) AS cosine
    FROM shares own JOIN shares other USING (word)
    WHERE own.mention_id IS NOT NULL AND other.prototype_id IS NOT NULL
    GROUP BY own.mention_id, other.prototype_id, other.context_class
    UNION ALL
    SELECT mention_id, unnest(['medical', 'personal']), 0 FROM windows
)
SELECT mention_id, {_MAX_SIMILARITY_COLUMNS}, {_classify_context(0.2)} FROM cosines GROUP BY mention_id"""

FLAG_PROTECTED_MENTIONS = f"""
WITH {_TEXTS_CTES}, {_MENTION_ENTITIES_CTES}, {_build_flagged_cte("entities")}
SELECT mention_id, context, protected_term, protected_org, protected_place FROM flagged"""

FLAG_PERSON_NAMES = f"""
WITH {_TEXTS_CTES}, {_MENTION_ENTITIES_CTES}, {_build_flagged_cte("entities")}
SELECT mention_id, context, is_name FROM flagged"""

DECIDE_REDACTIONS = f"""
WITH {_MENTION_DECISIONS_CTES} SELECT {_SPAN_COLUMNS}, redact, placeholder FROM decided"""

DEIDENTIFY_PAIRS = f"WITH {MENTION_REDACTION_CTES} SELECT * FROM redacted"

DEIDENTIFY_WITH_GLOSSARY = f"""
WITH policy_texts AS (
    SELECT kind, content FROM main.policy_texts
    UNION ALL
    SELECT 'protected_term', {strip_whitespace(to_lowercase("term"))} AS content FROM gazetteer
    WHERE label IN {lexicons.CLINICAL_LABELS} AND content != ''
)
FROM ({DEIDENTIFY_PAIRS})"""

REDACT_IDENTIFIERS = f"WITH {PATTERN_REDACTION_CTES} SELECT * FROM redacted"

# Defines `redacted` from `pairs`. DuckDB regexes don't support lookahead, so postal codes are
# matched by the default SSN pattern and then filtered out.
STRICT_REDACTION_CTES = rf"""{_UNPIVOT_CTE},
{_matches(lexicons.STRICT_IDENTIFIER_PATTERNS | {"SSN": lexicons.IDENTIFIER_PATTERNS["SSN"]})},
openings AS (
    SELECT *, row_number() OVER earlier AS step,
        start_char >= coalesce(max(end_char) OVER earlier, 0) AS opens
    FROM matches
    WHERE NOT (label = 'SSN' AND regexp_full_match(span_text, '\pN{{5}}-\pN{{4}}'))
    WINDOW earlier AS (
        PARTITION BY {_TEXT_KEY_COLUMNS} ORDER BY start_char, end_char DESC, pattern
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
removed AS (
    SELECT {_TEXT_KEY_COLUMNS}, min(start_char) AS start_char, max(end_char) AS end_char,
        '[' || arg_min(label, step) || ']' AS placeholder
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY {_TEXT_KEY_COLUMNS} ORDER BY step) AS region FROM openings
    )
    GROUP BY {_TEXT_KEY_COLUMNS}, region
), {_REDACTION_CTES}"""

REDACT_IDENTIFIERS_STRICT = (
    f"WITH {PAIRS_CTES}, {STRICT_REDACTION_CTES} SELECT * FROM redacted"
)

DEIDENTIFY_BY_GAZETTEER = f"""
WITH RECURSIVE {_TEXTS_CTES}, {MATCHES_CTE}, {_GAZETTEER_ENTITIES_CTES}, {_DECISIONS_CTES}, {_REDACTION_CTES}
SELECT * FROM redacted"""

REDACTION_AUDIT = f"WITH {_MENTION_DECISIONS_CTES} SELECT * FROM removed"

REDACTION_TOTALS = f"""
WITH {_MENTION_DECISIONS_CTES}
SELECT source, label, detected, count(row_id) AS resolved, count(placeholder) AS redacted,
    coalesce(sum(end_char - start_char) FILTER (redact), 0)::BIGINT AS chars_removed,
    count(DISTINCT row_id) FILTER (redact) AS rows_affected
FROM (SELECT source, label, count(*) AS detected FROM candidates GROUP BY ALL)
LEFT JOIN decided USING (source, label)
GROUP BY source, label, detected"""

EXPOSED_IDENTIFIERS = f"""
WITH {_MENTION_DECISIONS_CTES},
exposed AS (
    SELECT {_SPAN_COLUMNS}, pattern, count(*)::INT AS exposed_chars
    FROM (SELECT *, unnest(range(start_char, end_char)) AS place FROM matches)
    ANTI JOIN (SELECT {_TEXT_KEY_COLUMNS}, unnest(range(start_char, end_char)) AS place FROM removed)
        USING ({_TEXT_KEY_COLUMNS}, place)
    GROUP BY ALL
)
SELECT {_SPAN_COLUMNS}, exposed_chars, if(redact IS NULL, 'overlapped', 'shielded') AS reason
FROM exposed LEFT JOIN decided USING ({_SPAN_COLUMNS}, pattern)"""
