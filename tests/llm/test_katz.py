"""Test the Katz backoff model against a dictionary-based reference. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from carecorpus.llm import katz, parcels, queries, vocabulary
from carecorpus.llm.katz import KatzModel, KatzSettings
from carecorpus.llm.katz_shards import COUNT_SCALE, RESERVED_MASS, good_turing_discounts
from carecorpus.llm.parcels import PARCELS, map_shards
from carecorpus.llm.vocabulary import score_unigrams
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_column_by_doc_id,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.after[history[start:]][word] += 1
        histograms = [Counter() for _ in range(order)]
        for history, word_counts in self.after.items():
            histograms[len(history)].update(word_counts.values())
        self.deductions = [
            good_turing_discounts([n[r] for r in range(7)]) for n in histograms
        ]
        self.totals = {
            history: word_counts.total() for history, word_counts in self.after.items()
        }
        self.weight = cache(self.weight)

    def events(self, text):
        tokens = (
            [" start"] * (self.order - 1) + split_words(text, lower=True) + [" end"]
        )
        positions = range(self.order - 1, len(tokens))
        return [(tuple(tokens[i - self.order + 1 : i]), tokens[i]) for i in positions]

    def weight(self, history):
        seen = self.after.get(history, ())
        leftover_mass = 1 - math.fsum(self.probability(history, word) for word in seen)
        if not history:
            return leftover_mass / len(seen)
        return leftover_mass / (
            1 - math.fsum(self.probability(history[1:], word) for word in seen)
        )

    def probability(self, history, word):
        if count := self.after.get(history, {}).get(word):
            discount = self.deductions[len(history)][min(count, 6)] / COUNT_SCALE
            return (count - discount) / self.totals[history]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*ngram)) for ngram in self.events(text)
        )

    def baseline(self, text):
        counts = [self.after[()][word] for _, word in self.events(text)]
        total = self.totals[()] + 0.1 * (len(self.after[()]) + 1)
        score = math.fsum(math.log10((count + 0.1) / total) for count in counts)
        return len(counts), sum(map(bool, counts)), score


def make_zipf_texts(count, seed):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


def test_discounts_match_katz_formula():
    # With 4 n(4) / n(1) = 0.1: d(1) = (0.6 - 0.1) / 0.9, d(2) = (0.5 - 0.1) / 0.9.
    discounts = [
        scaled / COUNT_SCALE
        for scaled in good_turing_discounts([0, 1000, 300, 100, 25])
    ]
    assert discounts == pytest.approx(
        [0, 4 / 9, 10 / 9, 20 / 9, RESERVED_MASS], abs=1e-4
    )
    assert good_turing_discounts([0, 0, 5, 9])[1:3] == [COUNT_SCALE // 2] * 2


@pytest.mark.parametrize(("order", "frequent_words"), [(2, 1_000), (3, 8), (4, 0)])
def test_scores_match_reference(documents_of, order, frequent_words):
    train_texts = [*make_zipf_texts(200, 0), *EDGE_CASE_TEXTS, *["hot pair " * 50] * 20]
    texts = [
        *train_texts,
        *make_zipf_texts(100, 1),
        "hot hot pair W1 unseen pair",
        "W1 w2 " * 2_000,
    ]
    settings = KatzSettings(order, frequent_words=frequent_words, tokens_per_shard=400)
    model = KatzModel.fit(documents_of(train_texts), None, settings)
    reference = ReferenceKatzModel(train_texts, order)

    num_shards = model.estimator.layout.shards
    assert model.ngrams.filter(f"shard >= {num_shards}").count() > 0
    scores = model.score(documents_of(texts), batch_share=1)
    assert_rows_equal(
        scores, [(i, reference.score(text)) for i, text in enumerate(texts)]
    )
    baseline = score_unigrams(documents_of(texts), model.vocabulary)
    assert_rows_equal(
        baseline, [(i, *reference.baseline(text)) for i, text in enumerate(texts)]
    )


def test_large_input_needs_few_scans_with_multistage_shuffle_and_slicing(
    documents_of, monkeypatch
):
    monkeypatch.setattr(parcels, "SLICE_RECORDS", 50)
    monkeypatch.setattr(vocabulary, "STRETCH_TOKENS", 333)
    train_texts = make_zipf_texts(80, 0)
    texts = [*make_zipf_texts(300, 1), " ".join(make_zipf_texts(900, 2))]
    settings = KatzSettings(tokens_per_shard=100, fan_out=8)
    model = KatzModel.fit(documents_of(train_texts), None, settings)
    reference = ReferenceKatzModel(train_texts, 3)

    scans = []
    original_map_documents = katz.map_documents
    monkeypatch.setattr(
        katz,
        "map_documents",
        lambda *args: scans.append(1) or original_map_documents(*args),
    )
    scores = model.score(documents_of(texts), batch_share=0.5)
    assert_rows_equal(
        scores, [(i, reference.score(text)) for i, text in enumerate(texts)]
    )
    assert len(scans) == 2


def test_trigrams_of_hot_bigram_are_distributed_across_shards(documents_of):
    train_texts = [" ".join(f"u{d}x{n} of the" for n in range(30)) for d in range(60)]
    train_texts += [*make_zipf_texts(60, 0), "the of", "of of", "of of", "of"]
    texts = [*train_texts, "unseen of the", "of the of the the", "the the of of"]
    model = KatzModel.fit(
        documents_of(train_texts), None, KatzSettings(tokens_per_shard=500)
    )
    layout = model.estimator.layout
    reference = ReferenceKatzModel(train_texts, 3)

    payloads = model.ngrams.filter(f"shard < {layout.shards}").toArrow()["parcel"]
    trigram_counts = [
        len(layout.read([payload], 3)[0].levels[-1]) for payload in payloads
    ]
    assert sum(trigram_counts) == sum(
        len(words) for h, words in reference.after.items() if len(h) == 2
    )
    assert max(trigram_counts) < 600
    scores = model.score(documents_of(texts), batch_share=1)
    assert_rows_equal(
        scores, [(i, reference.score(text)) for i, text in enumerate(texts)]
    )


def test_reference_probabilities_sum_to_one_per_history():
    reference = ReferenceKatzModel([*make_zipf_texts(100, 0), *["a b c"] * 9], 3)
    vocab = list(reference.after[()])
    for history in [
        (),
        ("w1",),
        ("w1", "w2"),
        ("a", "b"),
        (" start", " start"),
        ("new", "w1"),
    ]:
        oov_mass = len(vocab) * reference.probability(history, "new")
        assert oov_mass > 0
        assert sum(
            reference.probability(history, word) for word in vocab
        ) + oov_mass == pytest.approx(1)


def test_saved_model_reloads_and_is_not_shuffled(spark, table, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (2, None), (2, "b a"), (None, "c"), (-(2**63), "a")]
    documents = table(rows, DOCUMENT_SCHEMA).selectExpr("*", "1 AS shard", "2 AS score")
    KatzModel.fit(documents, str(tmp_path / "model"))
    model = KatzModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceKatzModel(["a b", "b a", "a"], 3)

    expected = [
        (doc_id, reference.score(text)) for doc_id, text in (rows[0], rows[3], rows[5])
    ]
    assert_rows_equal(model.score(documents), expected)
    tokens = table([(0, b"")], PARCELS)
    assert (
        get_physical_plan(map_shards(max, PARCELS, tokens, model.ngrams)).count(
            "Exchange"
        )
        == 1
    )
    assert not spark.catalog.listTables()


def test_each_shard_has_its_own_row_group_to_bound_reader_memory(
    documents_of, tmp_path
):
    train_df = documents_of([*make_zipf_texts(100, 0), "hot pair " * 1_000])
    KatzModel.fit(train_df, str(tmp_path / "model"), KatzSettings(tokens_per_shard=400))
    footers = list(
        map(pq.read_metadata, (tmp_path / "model" / "ngrams").glob("*.parquet"))
    )
    assert max(footer.num_rows for footer in footers) > 1
    for footer in filter(lambda footer: footer.num_rows, footers):
        assert footer.num_row_groups == footer.num_rows
        assert footer.row_group(0).column(1).compression == "UNCOMPRESSED"


def test_handles_empty_input(documents_of):
    model = KatzModel.fit(documents_of([]))
    assert model.score(documents_of([])).isEmpty()
    assert_rows_equal(model.score(documents_of(["a b"])), [(0, 0.0)])
    assert_rows_equal(
        score_unigrams(documents_of(["a b"]), model.vocabulary), [(0, 3, 0, 0.0)]
    )


def test_katz_scores_query_matches_reference(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    texts = read_column_by_doc_id(dataset_dir, "documents", "text")
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )

    def make_expected_row(doc_id, text):
        *counts, baseline = reference.baseline(text)
        return (
            doc_id,
            held_out[doc_id],
            *counts,
            reference.totals[()],
            baseline,
            reference.score(text),
        )

    assert_rows_equal(
        queries.katz_scores(spark, dataset_dir),
        [make_expected_row(*item) for item in texts.items()],
    )
