"""How to plug in a tagger, an encoder or a language model, and stand-ins for dry runs."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

T = TypeVar("T")

Tagger = Callable[[list[str]], Sequence[Iterable[tuple[int, int, str]]]]
"""Gives each text's entities as (start, end, label), in 0-based, end-exclusive code points."""

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]
"""Gives each text a vector; all are of one length."""

LanguageModel = Callable[[list[str]], Sequence[str]]
"""Gives each prompt a completion."""


@dataclass(frozen=True)
class Model(Generic[T]):
    """A model for use inside tasks.

    `load` is pickled and called once per Python worker, so it should read the weights itself
    instead of closing over them. Its result is called on at most `batch_size` texts at a time.
    """

    load: Callable[[], T]
    batch_size: int = 64


# Titles and words that give away the kind of the capitalised name next to them.
_NAME_PATTERN = r"(?![a-z])[^\W\d_][\w'-]+"
_NAME_CUE_PATTERNS = {
    "PERSON": rf"(?:Dr|Mr|Mrs|Ms|Prof|named|called)\.? ({_NAME_PATTERN}(?: {_NAME_PATTERN})?)",
    "ORG": rf" ({_NAME_PATTERN} (?:Hospital|Clinic|Institute|Foundation|University))\b",
    "GPE": rf" (?:in|near|from) ({_NAME_PATTERN})",
}


def load_cue_tagger() -> Tagger:
    """A crude tagger of capitalised names, to try a de-identification job without a real model."""
    cues = {label: re.compile(pattern) for label, pattern in _NAME_CUE_PATTERNS.items()}

    def tag(text: str) -> list[tuple[int, int, str]]:
        return [
            (*hit.span(1), label)
            for label, cue in cues.items()
            for hit in cue.finditer(text)
        ]

    return lambda texts: [tag(text) for text in texts]


def load_echo_model() -> LanguageModel:
    """A model that echoes its prompt and a fixed line, to try a response job without a GPU."""
    return lambda prompts: [
        f"{prompt} Your question has been received." for prompt in prompts
    ]


def load_undecided_judge() -> LanguageModel:
    """A judge that rates every response in the middle, to try a rating job without a service."""
    return lambda prompts: ["0.5"] * len(prompts)


CUE_TAGGER = Model(load_cue_tagger, batch_size=1024)
ECHO_MODEL = Model(load_echo_model, batch_size=1024)
UNDECIDED_JUDGE = Model(load_undecided_judge, batch_size=1024)
