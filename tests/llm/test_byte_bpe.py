"""Test byte-level BPE against tiktoken IDs and `tokenizers` offsets. All texts are synthetic."""

import base64
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from carecorpus.functions.tokens import resolve_tokenizer_path
from carecorpus.llm import queries
from carecorpus.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from carecorpus.llm.encoding import WordwiseEncoder, unpack_token_ids
from carecorpus.llm.long_texts import WINDOW_CHARS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_is_row_operator,
    ids_of,
    prose,
    read_column_by_doc_id,
)
from tests.support import assert_rows_equal, random_texts, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "the",
    "The",
    "'s",
    "'ll",
    "'",
    "é",
    "ß",
    "я",
    "中",
    "😀",
    "12",
    "٣",
    "!?",
    "aaaa",
    "<|endoftext|>",
    "́",
    "\x00",
]
TEXTS = [*EDGE_CASE_TEXTS, *random_texts(TEXT_FRAGMENTS, 3_000, 14), prose(250_000, 0)]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode():
    lines = resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_ids_match_tiktoken_and_round_trip(documents_of, bpe, encode):
    decoded_df = decode_ids(encode_texts(documents_of(TEXTS), bpe), bpe)
    assert collect_sorted_rows(
        decoded_df.select("doc_id", unpack_token_ids("ids"), "n_tokens", "decoded")
    ) == [
        (doc_id, encode(text), len(encode(text)), text or "")
        for doc_id, text in enumerate(TEXTS)
    ]


def test_offsets_match_tokenizers_library(documents_of, bpe):
    texts = TEXTS[:500]
    tokenizer = Tokenizer.from_str(bpe.definition)
    rows = collect_sorted_rows(
        encode_texts(documents_of(texts), bpe), "doc_id", "starts", "ends"
    )
    assert [list(zip(*row[1:])) for row in rows] == [
        tokenizer.encode(t or "").offsets for t in texts
    ]


def test_full_word_cache_does_not_affect_ids(bpe, encode):
    encoder = WordwiseEncoder(bpe.definition, remembered_words=10)
    for seed in range(4):
        text = prose(200, seed, vocabulary=50)
        assert ids_of(encoder.encode(pa.array([text]))[0].as_py()) == encode(text)


def test_encodes_long_text_without_spaces_in_windows(bpe, encode):
    text = "".join(random_texts("中文字符，", 200, 1_000))
    assert len(text) > 2 * WINDOW_CHARS
    (ids,) = WordwiseEncoder(bpe.definition).encode(pa.array([text])).to_pylist()
    assert ids_of(ids) == encode(text)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_char(table, bpe, encode):
    first_id, second_id = encode("😀")
    cases = [[first_id], [first_id, second_id], [10**6, *encode("a")]]
    rows = [(struct.pack(f"<{len(ids)}I", *ids),) for ids in cases]
    decoded_df = decode_ids(
        table([*rows, (None,), (b"\x00" * 5,)], "ids binary").coalesce(1), bpe
    )
    assert [
        (row.decoded, bytes(row.decoded_bytes)) for row in decoded_df.collect()
    ] == [
        ("�", "😀".encode()[:3]),
        *((text, text.encode()) for text in ("😀", "�a", "", "!")),
    ]


def test_handles_edge_case_tables_and_invalid_utf8(spark, table, bpe):
    assert_is_row_operator(table, lambda df: decode_ids(encode_texts(df, bpe), bpe))
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert decode_ids(encode_texts(invalid_utf8_df, bpe), bpe).first().decoded == "a�"


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark):
    cross_word_tokenizer = Tokenizer(
        models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    )
    with pytest.raises(ValueError, match="before spaces"):
        WordwiseEncoder.per_worker(cross_word_tokenizer.to_str())


def test_stored_document_digests_match_reference(spark, data_dir, encode):
    def compute_digests(text):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
            len(text),
        )

    texts = read_column_by_doc_id(data_dir, "documents", "text")
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_rows_equal(queries.byte_bpe_digests(spark, data_dir), expected)
