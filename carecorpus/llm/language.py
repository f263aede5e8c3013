"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, using the
sample's suffix automaton at one step per byte. Each phrase costs the bits needed for a pointer into
the sample, which makes samples of different sizes comparable. The lowest-cost language is chosen.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carecorpus.frames import collect_bounded
from carecorpus.functions.batches import cache_per_worker
from carecorpus.llm.arrays import count_per_list
from carecorpus.llm.automata import Automaton
from carecorpus.llm.blocks import Columns, add_columns
from carecorpus.llm.documents import (
    is_oversized,
    sample_per_class,
    limit_to_byte_budget,
)
from carecorpus.llm.words import to_terminated_bytes

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

# A cost advantage of this many bits, about one phrase, multiplies a language's odds by e.
_BITS_PER_ODDS = 16
# A text that needs more phrases per byte than this is probably in none of the sampled languages.
_FOREIGN_PHRASES_PER_BYTE = 0.75
_END_OF_TEXT = 0
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256)
)


def sample_languages(
    documents: DataFrame, sample_bytes: int = 65_536, max_texts: int = 128
) -> dict[str, bytes]:
    """Sample and normalise up to `max_texts` whole texts per `lang`, within `sample_bytes` in total.

    The samples are the entire model. Rows with a null `lang`, no letters, or a text larger than
    `sample_bytes` are ignored. The automata take about 300 bytes per sampled byte on each worker,
    so use smaller samples when there are many languages.
    """
    labelled_df = documents.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    ).filter(
        rf"lang IS NOT NULL AND octet_length(text) <= {sample_bytes} AND text RLIKE '\\p{{L}}'"
    )
    candidates_df = sample_per_class(
        labelled_df, "lang", "text", max_texts, is_oversized(sample_bytes)
    )
    sample_df = limit_to_byte_budget(candidates_df, ["lang"], sample_bytes)
    texts_by_lang = defaultdict(list)
    for row in sorted(
        collect_bounded(sample_df, MAX_LANGUAGES * max_texts, "The sample")
    ):
        texts_by_lang[row.lang].append(row.text)
    return {
        lang: _normalise_texts(pa.array([" ".join(texts)]))[0][:-1].tobytes()
        for lang, texts in texts_by_lang.items()
    }


def identify_languages(documents: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and its cost in `bits_per_byte` to each row.

    Only `text` is read. Ties are broken by language name. A text in an unsampled script still gets
    the lowest-cost language, but with a score near 0. A text that is null or has no letters gets
    `und` with score 0 and null cost, as does every text if there are no samples.
    """
    languages = np.array([*sorted(samples), UNDETERMINED_LANGUAGE], object)
    get_parsers = cache_per_worker(
        lambda: [PhraseParser(samples[lang]) for lang in sorted(samples)]
    )

    def identify_batch(texts: pa.Array) -> Columns:
        if not get_parsers():
            return (
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        data, offsets = _normalise_texts(texts)
        bits = np.array([parser.bits(data, offsets) for parser in get_parsers()])
        lengths = np.maximum(np.diff(offsets) - 1, 1)
        unknown_lang_bits = (
            lengths
            * _FOREIGN_PHRASES_PER_BYTE
            * min(p.bits_per_phrase for p in get_parsers())
        )
        log_odds = np.vstack([bits, unknown_lang_bits]) / -_BITS_PER_ODDS
        score = np.exp(log_odds[:-1].max(axis=0) - np.logaddexp.reduce(log_odds))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        return (
            languages[np.where(has_letter, bits.argmin(axis=0), -1)],
            score * has_letter,
            pa.array(bits.min(axis=0) / lengths, mask=~has_letter),
        )

    schema = "lang_pred string, score double, bits_per_byte double"
    return add_columns(documents, "text", identify_batch, schema)


class PhraseParser:
    """A sample's suffix automaton, extended so that a missing transition starts a new phrase.

    For each symbol s, state s means that a phrase has just started with s. Symbol 0 represents all
    bytes absent from the sample, each of which forms its own phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        self._width = len(alphabet) + 1
        self._symbol_of = bytes(
            alphabet.index(b) + 1 if b in alphabet else 0 for b in range(256)
        )
        self.bits_per_phrase = math.log2(len(sample) + 256)
        states = build_suffix_automaton(sample.translate(self._symbol_of))
        table = np.tile(
            np.arange(self._width, dtype=np.int32), (self._width + len(states), 1)
        )
        edges = [
            (state, *edge)
            for state, transitions in enumerate(states)
            for edge in transitions.items()
        ]
        source, symbol, target = np.array(edges, np.int32).reshape(-1, 3).T
        table[source + self._width, symbol] = target + self._width
        table[symbol[source == 0]] = table[target[source == 0] + self._width]
        self._automaton = Automaton(table)

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase. Each phrase is a longest match."""
        symbols = np.frombuffer(data.tobytes().translate(self._symbol_of), np.uint8)
        return self._automaton.run(symbols) < self._width

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each normalised text, excluding its end marker."""
        return (
            count_per_list(self.phrase_starts(data), offsets) - 1
        ) * self.bits_per_phrase


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the transitions of each state in the text's suffix automaton (Blumer et al., 1985).

    Paths from state 0 correspond to the substrings of the text.
    """
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, collapse runs of ASCII non-letters to a space, and add an end marker."""
    raw, offsets = to_terminated_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(raw).translate(_LETTERS_ONLY_TABLE), np.uint8)
    data[offsets[1:] - 1] = _END_OF_TEXT
    is_space = data == _SPACE
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    return data, np.append(0, np.flatnonzero(data == _END_OF_TEXT) + 1)
