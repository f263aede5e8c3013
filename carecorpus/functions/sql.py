"""Building blocks for Spark SQL expressions."""

import zlib
from collections.abc import Callable, Collection, Iterable, Mapping

Sql = str
"""A Spark SQL expression string, such as a plain column name."""

# Escape the brace because Spark applies variable substitution to "${...}", even in string literals.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: str | float | Mapping | Iterable | None) -> Sql:
    """Render a value as a SQL literal: null, a string, a number, or an array or map of these."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value}D"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return f"array({', '.join(map(literal, value))})"


def identifier(name: str) -> Sql:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def bind(value: Sql, body: Callable[[Sql], Sql]) -> Sql:
    """Return `body(value)`, evaluating `value` only once however often the body references it.

    Spark does not eliminate common subexpressions inside lambdas or across CASE branches.
    """
    if value.isidentifier():
        return f"({body(value)})"
    variable = f"_bound_{zlib.crc32(value.encode()):x}"
    return f"transform(array({value}), {variable} -> {body(variable)})[0]"


def scan_array(items: Sql, step: Callable[[Sql, Sql], Sql]) -> Sql:
    """Compute an integer prefix scan: 0, followed by `step(acc, item)` for each array item.

    Values are accumulated in a string, since appending to an array copies it element by element.
    """
    next_value = step("state.value", "item")
    return f"""aggregate(
        {items},
        struct(0 AS value, '0' AS trail),
        (state, item) -> struct({next_value} AS value, concat(state.trail, ',', {next_value}) AS trail),
        state -> CAST(split(state.trail, ',') AS array<int>)
    )"""


def is_in(value: Sql, values: Collection[str]) -> Sql:
    """Check whether the value is one of `values`."""
    return f"({value} IN ({', '.join(map(literal, values))}))" if values else "false"


def lookup(mapping: Mapping[str, str], key: Sql) -> Sql:
    """Look up the key in the mapping, returning null if it is missing."""
    return f"try_element_at({literal(mapping)}, {key})" if mapping else "NULL"


def safe_divide(numerator: Sql, denominator: Sql) -> Sql:
    """Divide two numbers, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def is_finite(number: Sql) -> Sql:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('infinity'))"
