"""Tests that BPE encoding matches tiktoken regardless of chunking, and decodes losslessly."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers.pre_tokenizers import ByteLevel

from armlog.llm.bpe import decode, encode_documents
from armlog.llm.pre_tokens import PATTERN, split_pre_tokens
from armlog.llm.queries import token_round_trip
from armlog.llm.vocabulary import load_named_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_corpus_df,
    prose,
    load_tiktoken_encoding,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "the",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "\x85",
]
EDGE_CASE_FRAGMENTS += [
    "!",
    "7",
    "½",
    "é",
    "\u0301",
    "語",
    "😀",
    "<|endoftext|>",
    "a" * 9,
    " " * 9,
]
# Exclude unassigned code points: libraries built on different Unicode versions disagree on them.
ASSIGNED_UNICODE_TEXTS = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


@pytest.fixture(scope="module")
def vocabulary():
    return load_named_vocabulary(RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    encoding = load_tiktoken_encoding(RANKS_FILE)
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def generate_edge_case_texts(n_texts, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(120)))
        for _ in range(n_texts)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | ASSIGNED_UNICODE_TEXTS,
        max_size=4,
    )
)
def test_pre_tokens_match_regex_pattern(texts):
    pre_tokens, offsets = split_pre_tokens(pa.array(texts, pa.string()))
    actual = pa.LargeListArray.from_arrays(offsets, pre_tokens.cast(pa.string()))
    assert actual.to_pylist() == [regex.findall(PATTERN, text) for text in texts]


def test_pre_tokenization_matches_tokenizers_library_for_all_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    expected = [end - start for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)]
    pre_tokens, _ = split_pre_tokens(pa.array([text]))
    assert pc.utf8_length(pre_tokens.cast(pa.string())).equals(
        pa.array(expected, pa.int32())
    )


def test_encoding_matches_tiktoken_for_newer_unicode_characters(
    vocabulary, expected_ids
):
    texts = [
        f"{character}'s {character}."
        for character in "\u088f\u1c89\U00011de0\U000323b0"
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_encoding_matches_tiktoken_for_short_and_long_pre_tokens(
    vocabulary, expected_ids
):
    runs = [
        char * n
        for char in ("a", " ", "-", "語", "0")
        for n in (2, 3, 43, 128, 129, 3000)
    ]
    texts = [*runs, "".join(prose(2000, 1)), *generate_edge_case_texts(2000, 1)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(9, 9), (23, 12), (5, 1), (64, 40)]
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids, chunk_chars, overlap_chars
):
    texts = [
        *generate_edge_case_texts(400, chunk_chars),
        *EDGE_CASE_TEXTS,
        "x" * 500 + " y z" * 50,
    ]
    encoded_df = encode_documents(
        create_corpus_df(spark, texts), vocabulary, chunk_chars, overlap_chars
    )
    actual = sorted(encoded_df.select("*", decode("token_ids", vocabulary)).collect())
    assert actual == [
        (doc_id, expected_ids(t), (t or "").encode()) for doc_id, t in enumerate(texts)
    ]


def test_handles_duplicate_rows_null_ids_and_very_long_texts(
    spark, vocabulary, expected_ids
):
    long_text = " 😀 ".join(prose(150_000, 1))
    other_text = " ".join(prose(9000, 2))
    ids = [1, 1, 1, None, None, 2, 2, 3]
    texts = [other_text, other_text, long_text, other_text, other_text, "a", "a", None]
    docs = create_corpus_df(spark, texts, ids).withColumns(
        {"piece": lit(1), "token_ids": lit(2)}
    )
    actual = Counter(map(tuple, encode_documents(docs, vocabulary).collect()))
    assert actual == Counter(zip(ids, map(expected_ids, texts)))
    assert encode_documents(create_corpus_df(spark, []), vocabulary).isEmpty()


def test_query_returns_token_id_and_text_digests(spark, data_dir, expected_ids):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    texts = read_column_by_id(f"{data_dir}/sf0.01", "documents", "text")
    assert sorted(token_round_trip(spark, f"{data_dir}/sf0.01").collect()) == [
        (
            doc_id,
            len(expected_ids(text)) // 4,
            sha256_hex(expected_ids(text)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_named_vocabulary("word_bpe_49k.json")
