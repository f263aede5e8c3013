"""Templates and parsers for fine-tuning records and chat prompts."""

import re

from carecorpus.functions.sql import Sql, literal
from carecorpus.functions.text import strip

# Markers and templates for the record files and the language model's chat format.
QUESTION_MARKER = "Question:"
ANSWER_MARKER = "Answer:"
BOS_MARKER = "<s>"
EOS_MARKER = "</s>"
PROMPT_END_MARKER = "[/INST]"
RECORD_TEMPLATE = "Question: {question}\nAnswer: {answer}"
PROMPT_TEMPLATE = "<s>[INST] {instruction}\n\nQuery: {query} [/INST]"
CHAT_TEMPLATE = PROMPT_TEMPLATE + " {answer}</s>"


def render_template(template: str, /, **values: Sql) -> Sql:
    """Replace each `{name}` in the template with its value. Substitution is not recursive."""
    segments = re.split(r"\{(" + "|".join(values) + r")\}", template)
    exprs = [
        values[segment] if index % 2 else literal(segment)
        for index, segment in enumerate(segments)
    ]
    return f"concat({', '.join(exprs)})"


def has_answer(text: Sql) -> Sql:
    """Check whether a record contains an answer marker."""
    return f"contains({text}, {literal(ANSWER_MARKER)})"


def record_question(text: Sql) -> Sql:
    """Extract the text before a record's first answer marker, with question markers removed."""
    before_answer = f"substring_index({text}, {literal(ANSWER_MARKER)}, 1)"
    return strip(f"replace({before_answer}, {literal(QUESTION_MARKER)})")


def record_answer(text: Sql) -> Sql:
    """Extract the text after the first answer marker, up to any second one; empty if it has none."""
    return strip(f"split_part({text}, {literal(ANSWER_MARKER)}, 2)")


def reply_of(completion: Sql) -> Sql:
    """Extract the reply from a model completion, removing any echoed prompt."""
    return strip(f"substring_index({completion}, {literal(PROMPT_END_MARKER)}, -1)")


def strip_chat_markers(text: Sql) -> Sql:
    """Remove the leading BOS and trailing EOS markers from a rendered chat."""
    return f"substr({text}, {len(BOS_MARKER) + 1}, length({text}) - {len(BOS_MARKER + EOS_MARKER)})"
