"""Test the source audit against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from carecorpus.llm import divergence, queries, queries_sql, terms
from carecorpus.llm.divergence import DivergenceSettings, audit_sources
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_sorted_rows,
    run_sql,
    get_shuffled_columns,
)

INPUT_SCHEMA = "lang string, source string, text string"
SMALL_CORPUS_SETTINGS = DivergenceSettings(min_documents=3, top_terms=4)


def reference_audit(rows, settings):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowered = (text or "").encode().lower().decode()
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(tokens)
        doc_freqs[lang or ""].update(set(tokens))

    def compute_shares(term_counts, vocab):
        total = sum(term_counts[term] + settings.added_count for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + settings.added_count) // total
            for term in vocab
        }

    expected = []
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= settings.min_documents
        ]
        overall = compute_shares(sum(sources.values(), Counter()), vocab)
        by_source = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, shares in by_source.items():
            distances = {
                name: sum(abs(shares[term] - other_shares[term]) for term in vocab)
                for name, other_shares in by_source.items()
                if name != source
            }
            excess = {t: shares[t] - overall[t] for t in vocab if sources[source][t]}
            excess = {term: value for term, value in excess.items() if value > 0}
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess, settings.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                expected += [
                    (lang, source, part, *x, rank)
                    for rank, x in enumerate(ranked[:limit], 1)
                ]
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        a + b for a in ("a", "B", "É", "é", "😀", "～", "z" * 20) for b in "abcdefGH"
    ]
    separators = [" ", "\n", "_", "7", "@", "[", "`", "{", "\x7f", "\x00"]

    def make_text():
        sampled = rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 25))
        return "".join(word + rng.choice(separators) for word in sampled)

    sources = ["hot"] * 4 + ["b", "c", "é", "😀", "～", "", None]
    langs = ["en", "de", "", None]
    random_rows = [
        (rng.choice(langs), rng.choice(sources), make_text()) for _ in range(300)
    ]
    edge_cases = [("en", "odd", text) for text in EDGE_CASE_TEXTS]
    without_terms = [
        ("en", "silent", None),
        ("xx", "a", "rare"),
        ("xx", "b", "1"),
        ("yy", "a", ""),
    ]
    single_source = [("zz", "only", "same same")] * 3
    return random_rows + random_rows[:20] + edge_cases + without_terms + single_source


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"digest_bits": 5},
        {"digest_bits": 1, "sources_per_band": 2, "cells_per_tile": 40},
    ],
    ids=["default", "some collisions", "only collisions in many tiles"],
)
def test_audit_matches_reference(table, rows, sizes):
    documents = (
        table(rows, INPUT_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS digest", "2 AS count")
    )
    assert_rows_equal(
        audit_sources(documents, replace(SMALL_CORPUS_SETTINGS, **sizes)),
        reference_audit(rows, SMALL_CORPUS_SETTINGS),
    )


def test_rare_terms_are_dropped_despite_hash_collisions(table):
    rows = [("en", "a", f"{letter} often") for letter in "abcdefgh"]
    result = terms.count_terms(
        table(rows, INPUT_SCHEMA), min_documents=2, digest_bits=1
    )
    joined_df = result.counts.join(result.spellings, terms.TERM_KEY)
    assert collect_sorted_rows(joined_df, "term", "count") == [("often", 8)]


def test_cutoff_ties_break_by_byte_order_and_long_text_counts_as_one_document(table):
    tied_text = "😀 ～ é z y x w v"
    rows = [("en", "a", tied_text)] * 3 + [("en", "b", "other")] * 2
    rows.append(("en", "b", "once " * 1_000_000 + "other"))
    audit = audit_sources(
        table(rows, INPUT_SCHEMA), replace(SMALL_CORPUS_SETTINGS, top_terms=7)
    ).toArrow()
    assert_rows_equal(
        audit, reference_audit(rows, replace(SMALL_CORPUS_SETTINGS, top_terms=7))
    )
    items = {item for (item,) in collect_sorted_rows(audit, "item")}
    assert "～" in items and "other" in items and not {"😀", "once"} & items


def test_empty_input_returns_no_rows_and_zero_smoothing_is_rejected(table):
    assert audit_sources(table([], INPUT_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        DivergenceSettings(added_count=0)


def test_shares_are_exact_for_large_counts(table):
    count = 7 * 10**13 + 1
    total = 9 * 10**14 + 7
    vocab_size = 10**9 + 9
    df = table(
        [(count, total, vocab_size)], "n bigint, total bigint, vocabulary bigint"
    )
    share = df.selectExpr(
        divergence._scaled_share("n", "total", SMALL_CORPUS_SETTINGS)
    ).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 5 * vocab_size)


def test_counts_shuffle_only_digests_and_rare_term_strings_are_not_resolved(
    table, monkeypatch
):
    shuffled_columns = {}
    original_materialize = terms.materialize

    def spy_materialize(df, name):
        shuffled_columns[name] = set().union(*get_shuffled_columns(df))
        return original_materialize(df, name)

    monkeypatch.setattr(terms, "materialize", spy_materialize)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    rows = [
        ("en", "a", f"often rare{str(n).translate(digits_to_letters)}")
        for n in range(2_000)
    ]
    result = terms.count_terms(table(rows, INPUT_SCHEMA), min_documents=30)
    assert (
        "digest" in shuffled_columns["term-counts"]
        and "term" not in shuffled_columns["term-counts"]
    )
    assert "term-variants" not in shuffled_columns
    assert result.spellings.count() < 60


def test_source_divergence_query_matches_sql(spark, data_dir):
    expected = run_sql(queries_sql.SOURCE_DIVERGENCE, data_dir)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_dataframes_equal(queries.source_divergence(spark, data_dir), expected)
