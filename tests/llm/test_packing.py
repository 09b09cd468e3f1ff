"""Tests that packing emits every token exactly once and fills sequences without gaps."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from armlog.llm.packing import assemble_sequences, pack_documents
from armlog.llm.queries import packed_pieces
from tests.llm.support import read_column_by_id, get_tokenizer_path


def create_tokenised_df(spark, rows):
    serialized_rows = [
        (doc_id, ids if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return spark.createDataFrame(serialized_rows, "doc_id long, token_ids binary")


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def test_query_token_ids_match_tokenizers_library(spark, data_dir):
    texts = read_column_by_id(f"{data_dir}/sf0.01", "documents", "text")
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for doc_id, t in texts.items()
    }
    position, packed_counts = 0, Counter()
    for piece in (
        packed_pieces(spark, f"{data_dir}/sf0.01")
        .sort("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_packs_edge_case_documents_contiguously_across_partitions(spark):
    rows = [
        (7, [1, 2, 3]),
        (None, [4]),
        (8, None),
        (8, []),
        (9, [5, 6, 7, 8, 2**32 - 1, 9]),
    ]
    docs = create_tokenised_df(spark, rows).withColumns(
        {"part": lit("x"), "offset": lit(3)}
    )
    pieces = pack_documents(docs, sequence_length=4, end_id=50)
    sequences = assemble_sequences(pieces, 4, pad_id=60).sort("sequence_id").collect()
    assert [unpack_token_ids(row.token_ids) for row in sequences] == [
        [1, 2, 3, 50],
        [4, 50, 50, 50],
        [5, 6, 7, 8],
        [2**32 - 1, 9, 50, 60],
    ]
    assert [row.boundaries for row in sequences] == [
        [(0, 7, 0, 4)],
        [(0, None, 0, 2), (2, 8, 0, 1), (3, 8, 0, 1)],
        [(0, 9, 0, 4)],
        [(0, 9, 4, 3)],
    ]


@pytest.mark.parametrize(("n_ids", "padded"), [(3, 4), (4, 16)])
def test_power_of_two_length_is_not_padded(spark, n_ids, padded):
    pieces = pack_documents(create_tokenised_df(spark, [(1, range(n_ids))]), 16)
    assert (
        len(unpack_token_ids(assemble_sequences(pieces, 16).first().token_ids))
        == padded
    )


def test_handles_very_long_document_and_empty_input(spark):
    pieces = (
        pack_documents(create_tokenised_df(spark, [(1, np.arange(5_000_000))]))
        .sort("start")
        .toArrow()
    )
    assert unpack_token_ids(b"".join(pieces["token_ids"].to_pylist())) == [
        *range(5_000_000),
        0,
    ]
    assert pack_documents(create_tokenised_df(spark, [])).isEmpty()
