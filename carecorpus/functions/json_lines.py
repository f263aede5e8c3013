"""Strict parsing of a single JSON Lines record."""

from carecorpus.functions.sql import Sql, bind, literal
from carecorpus.functions.templates import render_template

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_single_json_object(line: Sql, data_type: str) -> Sql:
    """Parse the line as a map or a struct with a `text` field.

    The result is null unless the line is exactly one JSON object that conforms to `data_type`.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    line is parsed as the first of two array elements, followed by a sentinel holding its hash. If
    the second parsed element is the sentinel, the line had no trailing content.
    """
    sentinel = f"string(xxhash64({line}))"
    envelope = render_template(
        '{"items":[{line},{"text":{seal}}]}', line=line, seal=sentinel
    )
    schema = f"items array<{data_type}>, corrupt string"
    return bind(
        f"from_json({envelope}, {literal(schema)}, {literal(_STRICT_JSON_OPTIONS)})",
        lambda parsed: f"""CASE
            WHEN {parsed}.corrupt IS NULL AND string(get({parsed}.items, 1).text) = {sentinel}
                THEN {parsed}.items[0]
        END""",
    )
