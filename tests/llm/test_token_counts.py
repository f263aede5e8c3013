"""Tests for token counting, using `tokenizers` as the reference. All texts are synthetic."""

import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, models

from carecorpus.functions.tokens import resolve_tokenizer_path
from carecorpus.llm import queries, token_counts
from carecorpus.llm.long_texts import encode_in_windows
from carecorpus.llm.pretokens import PretokenSplitter, TokenLengthTable
from carecorpus.llm.token_counts import CacheSizes, TokenCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_is_row_operator,
    prose,
    read_column_by_doc_id,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    random_texts,
    collect_sorted_rows,
)

WORDS, BYTES = FILES = "word_bpe_49k.json", "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aZst19 \n\t\r.,!'\"<|>=-_éÉİıΣςß中文。，—’😀²٣",
    *"\xa0　\x85\x1c\x00̸́‍K;ᆨ⫝̸῭",
    *("'s", "'re", "'LL", "the", "ing", "  ", "가"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof"),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_counts(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def split_texts(splitter, texts, window_bytes):
    pretokens_by_text = [[] for _ in texts]
    for pretokens, offsets in splitter.cut(pa.array(texts), window_bytes):
        for i in np.flatnonzero(np.diff(offsets)):
            pretokens_by_text[i] += map(
                bytes.decode, pretokens[offsets[i] : offsets[i + 1]].to_pylist()
            )
    return pretokens_by_text


@pytest.fixture(scope="module")
def counter(documents_of):
    return TokenCounter.prepare(
        resolve_tokenizer_path(WORDS), documents_of(["some frequent words"])
    )


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize(
    "sizes", [CacheSizes(), CacheSizes(20, 10, 100)], ids=["roomy", "tiny"]
)
def test_counts_match_reference_tokenizer(documents_of, name, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(TEXT_FRAGMENTS, 3_000, 12),
        prose(20_000, 0),
        "中文" * 80_000,
    ]
    documents_df = documents_of(texts)
    counts_df = TokenCounter.prepare(
        resolve_tokenizer_path(name), documents_df, sizes
    ).count(documents_df)
    expected = zip(
        range(len(texts)),
        texts,
        reference_token_counts(load_reference_tokenizer(name), texts),
    )
    assert_rows_equal(
        counts_df.drop("text"),
        [
            (doc_id, len((text or "").encode()), n, n > 2048)
            for doc_id, text, n in expected
        ],
    )


@pytest.mark.parametrize("name", FILES)
def test_splitting_next_to_any_character_preserves_token_ids(name):
    tokenizer = load_reference_tokenizer(name)
    splitter = PretokenSplitter.of(tokenizer)
    texts = [
        f"a{c}.{c}1{c} {c}'s{c}{c}a" for c in map(chr, np.flatnonzero(splitter.kinds))
    ]
    pretokens_by_text = split_texts(splitter, texts, 50_001)
    unique_pretokens = list(set(chain.from_iterable(pretokens_by_text)))
    ids_by_pretoken = dict(
        zip(
            unique_pretokens,
            (encoding.ids for encoding in tokenizer.encode_batch(unique_pretokens)),
        )
    )
    for pretokens, expected in zip(pretokens_by_text, tokenizer.encode_batch(texts)):
        assert [
            token_id for pretoken in pretokens for token_id in ids_by_pretoken[pretoken]
        ] == expected.ids, pretokens


@pytest.mark.parametrize("window_bytes", [1, 2, 7, 1_000])
def test_pretokenization_is_independent_of_window_size(window_bytes):
    texts = ["It's 42 été!?", "", "中文。字 <|endoftext|>", "x"]
    assert split_texts(
        PretokenSplitter.of(load_reference_tokenizer(WORDS)), texts, window_bytes
    ) == [
        ["It", "'s", " ", "4", "2", " ", "été", "!?"],
        [],
        ["中文", "。", "字", " <|endoftext|>"],
        ["x"],
    ]
    byte_level_pretokens = split_texts(
        PretokenSplitter.of(load_reference_tokenizer(BYTES)), texts, window_bytes
    )
    assert byte_level_pretokens[0] == ["It", "'s", " 42", " été", "!?"]


@pytest.mark.parametrize("added", [AddedToken("<id 7>"), AddedToken("zz", lstrip=True)])
def test_respects_added_tokens_and_ignores_truncation_and_padding(
    documents_of, tmp_path, added
):
    tokenizer = load_reference_tokenizer(BYTES)
    texts = ["a<id 7>b <id 8> zz.  zz", "one two three four five"]
    tokenizer.add_tokens([added])
    expected = reference_token_counts(tokenizer, texts)
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(str(tmp_path / "own.json"))
    documents_df = documents_of(texts)
    counts_df = TokenCounter.prepare(tmp_path / "own.json", documents_df).count(
        documents_df
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("name", FILES)
def test_windowed_encoding_matches_full_text_encoding(name):
    tokenizer = load_reference_tokenizer(name)
    rng = random.Random(0)
    alphabets = "x", "ab", "etaoinsh", "中文字符", "!?'s", " \n", "😀é́", TEXT_FRAGMENTS
    for alphabet in alphabets:
        text = "".join(rng.choices(alphabet, k=8_000))
        id_chunks = list(encode_in_windows(tokenizer, text, window_chars=512))
        assert list(chain.from_iterable(id_chunks)) == tokenizer.encode(text).ids
        assert max(map(len, id_chunks)) < 4_000


def test_lookup_table_matches_exact_keys_only():
    keys = [
        b"",
        b"\x00",
        b"\x00\x00",
        *(b"w%d" % n * (n % 9 + 1) for n in range(5_000)),
    ]
    table = TokenLengthTable(pa.array(keys), np.arange(len(keys)))
    missing_keys = [key + b"!" for key in keys]
    assert table.look_up(pa.array(keys + missing_keys)).tolist() == [
        *range(len(keys)),
        *[-1] * len(missing_keys),
    ]


def test_encodes_only_pretokens_that_miss_both_cache_tiers(counter, monkeypatch):
    cache_misses = []
    original_encode = token_counts._encoded_lengths

    def encode_spy(tokenizer, pretokens):
        cache_misses.extend(pretokens)
        return original_encode(tokenizer, pretokens)

    monkeypatch.setattr(token_counts, "_encoded_lengths", encode_spy)
    cache = token_counts._TieredCache(counter)
    for text in ("some rare words rare", "frequent rare novel"):
        cache.count(pa.array([text]))
    assert cache_misses == [b"rare", b"novel"]


def test_lookup_table_is_bounded_and_counting_does_not_shuffle(documents_of):
    documents_df = documents_of(["aa aa aa bb bb cc dd", "a " * 2048, "a " * 2049])
    bounded_counter = TokenCounter.prepare(
        resolve_tokenizer_path(WORDS), documents_df, CacheSizes(table_entries=3)
    )
    assert len(bounded_counter.frequent) == 3
    assert bounded_counter.frequent.look_up(
        pa.array([b" ", b"a", b"aa", b"bb"])
    ).tolist() == [0, 1, 1, -1]
    counts_df = bounded_counter.count(documents_df)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df, "doc_id", "over_limit") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_handles_edge_case_inputs(table):
    def count_tokens(df):
        return TokenCounter.prepare(resolve_tokenizer_path(WORDS), df).count(df)

    assert_is_row_operator(table, count_tokens)


def test_rejects_non_bpe_tokenizers(documents_of, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="no byte-pair tokenizer"):
        TokenCounter.prepare(tmp_path / "words.json", documents_of([]))


def test_stored_document_counts_match_reference(spark, data_dir):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    expected = list(
        zip(
            texts,
            reference_token_counts(load_reference_tokenizer(WORDS), texts.values()),
        )
    )
    assert (
        collect_sorted_rows(queries.token_counts(spark, data_dir), "doc_id", "n_tokens")
        == expected
    )
