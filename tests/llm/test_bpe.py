"""Test that pretokenization matches the reference regex, token ids match tiktoken, and text round-trips."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from escrutinio.llm.bpe import decode, encode, encode_and_decode, read_ranks
from escrutinio.llm.jobs import RANKS_FILE, load_vocabulary, token_digests
from escrutinio.llm.pretokenizer import Pretokenizer
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_dataframe,
    prose,
    read_sample_rows,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''' \n\t\xa0\x1cstmdrvleSé漢1½!\N{COMBINING ACUTE ACCENT}😀"


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}")
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1_000, deadline=None)
@given(texts=st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=4))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    expected = [
        [pretoken.encode() for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)]
        for text in texts
    ]
    assert pretokenizer.split(pa.array(texts, pa.string())).to_pylist() == expected


def test_ids_and_offsets_match_tiktoken_for_edge_case_and_long_texts(spark, library):
    rng = random.Random(1)
    vocabulary = load_vocabulary()
    unicode_sample = "'s ".join(
        chr(codepoint)
        for codepoint in range(0, 0x32000, 3)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "=" * 3_001,
        " " * 999 + "x",
        "'" * 500 + "s",
        unicode_sample,
    ]
    texts += [prose(400_000, seed=1), "".join(rng.choices("etaoinsh", k=20_000))]
    texts += [
        "".join(rng.choices(alphabet, k=70))
        for alphabet in (EDGE_CASE_CHARS, "ab", "01", "-=.")
        for _ in range(200)
    ]
    result = collect_by_id(
        decode(
            encode(create_dataframe(spark, enumerate(texts)).coalesce(1), vocabulary),
            vocabulary,
        )
    )
    for doc_id, text in enumerate(texts):
        text_bytes, row = (text or "").encode(), result[doc_id]
        assert (
            row["ids"] == library.encode_ordinary(text or "")
            and row["decoded"] == text_bytes
        )
        token_bytes = [
            text_bytes[start:stop]
            for start, stop in zip(
                row["offsets"], [*row["offsets"][1:], len(text_bytes)]
            )
        ]
        assert token_bytes == library.decode_tokens_bytes(row["ids"])


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    docs_df = spark.range(1).selectExpr("string(unhex('61FF62')) AS text")
    decoded_df = encode_and_decode(docs_df, load_vocabulary()).select("decoded")
    assert_rows_equal(decoded_df, [("a\N{REPLACEMENT CHARACTER}b".encode(),)])


def test_null_ids_decode_to_empty_bytes(spark):
    ids_df = create_dataframe(
        spark, [(None,), ([],), ([64, None, 65],)], "ids array<int>"
    )
    assert_rows_equal(
        decode(ids_df, load_vocabulary()).select("decoded"), [(b"",), (b"",), (b"ab",)]
    )


def test_token_digests_match_tiktoken_on_sample_documents(spark, sample, library):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(token_digests(spark, str(sample)), expected)
