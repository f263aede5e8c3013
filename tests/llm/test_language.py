"""Test language identification. Texts defined in this module are synthetic."""

import math
import re

import numpy as np
import pytest

from carecorpus.llm import queries
from carecorpus.llm.automata import Automaton
from carecorpus.llm.language import PhraseParser, identify_languages, sample_languages
from tests.llm.support import assert_is_row_operator, read_column_by_doc_id
from tests.support import assert_rows_equal, random_texts

SAMPLES = {
    "aa": b"the cat sat on the mat with the hat",
    "bb": "der bär läuft über die straße".encode(),
}


def reference_phrase_starts(text, sample):
    starts = []
    for end in range(len(text)):
        if not starts or text[starts[-1] : end + 1] not in sample:
            starts.append(end)
    return starts


@pytest.mark.parametrize("seed", range(5))
def test_phrases_are_greedy_longest_matches(seed):
    sample = "".join(random_texts("aabc ", 10 * seed, 30, seed)).encode()
    text = (
        b"?" + "".join(random_texts([*"abcd ", "ab" * 200], 40, 20, seed + 9)).encode()
    )
    starts = PhraseParser(sample).phrase_starts(np.frombuffer(text, np.uint8))
    assert np.flatnonzero(starts).tolist() == reference_phrase_starts(text, sample)


@pytest.mark.parametrize("length", [0, 1, 256, 257, 5_000])
def test_parallel_lanes_match_sequential_run_even_if_states_never_converge(length):
    symbols = np.random.default_rng(0).integers(2, size=length, dtype=np.uint8)
    modulo_counter = Automaton((np.arange(7)[:, None] + np.arange(2)) % 7)
    assert modulo_counter.run(symbols).tolist() == (np.cumsum(symbols) % 7).tolist()


def test_identifies_languages_of_typical_and_edge_case_texts(table, documents_of):
    cases = [
        ("THE CAT, THE HAT!", "aa"),
        ("Über die Straße", "bb"),
        ("the cat sat " * 50 + "der bär läuft " * 100_000, "bb"),
        *((text, "und") for text in (None, "", "12 ... 😀 ٣")),
    ]
    predictions = identify_languages(documents_of([text for text, _ in cases]), SAMPLES)
    assert_rows_equal(
        predictions.selectExpr(
            "doc_id", "lang_pred", "score BETWEEN 0.9 AND 1", "score = 0"
        ),
        [(i, lang, lang != "und", lang == "und") for i, (_, lang) in enumerate(cases)],
    )
    assert_is_row_operator(
        table, lambda documents: identify_languages(documents, SAMPLES)
    )


def test_handles_ties_and_missing_samples(documents_of):
    for samples, expected in (
        ({"y": b"ab", "x": b"ab"}, ("x", 0.5)),
        ({}, ("und", 0.0)),
    ):
        predictions = identify_languages(documents_of(["ab" * 500]), samples)
        assert_rows_equal(predictions.select("lang_pred", "score"), [expected])


def test_unseen_script_scores_low_even_with_single_language(documents_of):
    predictions = identify_languages(
        documents_of(["中文 文字 " * 20]), {"aa": SAMPLES["aa"]}
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [("aa", 0.0)])


def test_sampling_respects_size_limit_and_skips_invalid_rows(table):
    rows = [("x", "Ab,  cÉ")] * 2 + [
        (None, "a"),
        ("y", None),
        ("y", "1"),
        ("z", "z" * 99),
    ]
    rows += [("z", letter * 6) for letter in "abc"]
    samples = sample_languages(table(rows, "lang string, text string"), sample_bytes=10)
    assert samples.pop("z") in (b"a" * 6, b"b" * 6, b"c" * 6)
    assert samples == {"x": "ab cé".encode()}
    assert sample_languages(table([], "lang string, text string")) == {}


def test_samples_contain_full_texts_and_predictions_match_reference(
    table, documents_of
):
    def normalize(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    train_texts = {"x": f"abcabc {'mm ' * 400} bcab", "y": f"éfgéfg {'mm ' * 400} fgéf"}
    samples = sample_languages(table(train_texts.items(), "lang string, text string"))
    assert samples == {lang: normalize(text) for lang, text in train_texts.items()}

    texts = [
        f"{text}m"
        for text in random_texts(["abc", "BC", "Éf", "g", " ", "1,", "z"], 300, 9)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        bits_per_phrase = {
            lang: math.log2(len(sample) + 256) for lang, sample in samples.items()
        }
        phrase_counts = {
            lang: len(reference_phrase_starts(normalize(text), samples[lang]))
            for lang in samples
        }
        bits = {
            lang: phrase_counts[lang] * bits_per_phrase[lang]
            for lang in sorted(samples)
        }
        unknown_lang_bits = 0.75 * len(normalize(text)) * min(bits_per_phrase.values())
        best_lang = min(bits, key=bits.get)
        normalizer = sum(
            math.exp((bits[best_lang] - cost) / 16)
            for cost in (*bits.values(), unknown_lang_bits)
        )
        expected.append((doc_id, best_lang, 1 / normalizer))
    predictions = identify_languages(documents_of(texts), samples)
    assert_rows_equal(predictions.select("doc_id", "lang_pred", "score"), expected)


def test_accuracy_on_held_out_documents(spark, data_dir):
    languages = read_column_by_doc_id(data_dir, "documents", "lang")
    rows = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) > 0.98
