"""SQL expression builders and CTEs shared by the DuckDB queries."""

from collections.abc import Iterable

# DuckDB's built-in \s and \w match only ASCII.
SPACE_CHARACTERS = r"\t-\r\x{85}\p{Z}"
SPACE_PATTERN = f"[{SPACE_CHARACTERS}]"
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
NON_WORD_CHAR_PATTERN = r"[^\p{L}\p{N}_]"


def quoted(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def to_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return f"[{', '.join(map(quoted, values))}]"


def strip_whitespace(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g')"


def to_lowercase(text: str) -> str:
    """Apply full Unicode lowercasing; DuckDB's `lower` drops the dot of a dotted capital I."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def count_contained(text: str, phrases: Iterable[str]) -> str:
    """Build an expression that counts how many of the phrases are substrings of `text`."""
    return f"len(list_filter({to_list_literal(phrases)}, lambda phrase: contains({text}, phrase)))"


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Build a predicate that is true if any of the phrases is a substring of `text`."""
    return f"({count_contained(text, phrases)} > 0)"


def lookup_policy_text(name_expr: str) -> str:
    """Build a scalar subquery for the content of the policy entry named by a SQL expression."""
    return f"(SELECT content FROM policy_texts WHERE entry_name = {name_expr})"


PAIRS_CTES = """
pairs AS (
    SELECT 'mentalchat' AS source, row_id, input AS question, output AS answer FROM counsel_pairs
    UNION ALL
    SELECT 'medquad', row_id, question, answer FROM medical_pairs
),
complete_pairs AS (SELECT * FROM pairs WHERE question IS NOT NULL AND answer IS NOT NULL)"""

RECORDS_CTES = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS object FROM finetune_lines
),
classified_lines AS (
    SELECT line_id, split, object,
        CASE
            WHEN {strip_whitespace("line")} = '' THEN 'blank'
            WHEN json_type(object) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(object, '$.text') = 'VARCHAR'
                AND json_type(object, '$.source') = 'VARCHAR' THEN 'ok'
            ELSE 'incomplete'
        END AS status
    FROM objects
),
records AS (
    SELECT line_id, split, object, object ->> '$.text' AS text, object ->> '$.source' AS source,
        {strip_whitespace("replace(string_split(text, 'Answer:')[1], 'Question:', '')")} AS question,
        {strip_whitespace("string_split(text, 'Answer:')[2]")} AS answer,
        if(source = 'mentalchat', 'mental_health', 'medical') AS domain,
        if(source = 'mentalchat', 0, 1) AS label
    FROM classified_lines
    WHERE status = 'ok'
),
recovered AS (SELECT * FROM records WHERE question != '' AND answer != '')"""
