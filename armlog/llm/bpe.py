"""Byte-level BPE encoding and decoding for documents of any length.

Each text is split into overlapping chunks, which are pre-tokenised in parallel. A chunk may start
in the middle of a pre-token, but its scan soon resynchronises with that of the previous chunk. The
first boundary that both chunks share becomes a split point. The segments between split points are
encoded in parallel, and their token ids are concatenated in order. A text that fits in one chunk
has no split points and is not shuffled.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, which can be
read with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lag,
    lead,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from armlog.functions.values import present
from armlog.llm.corpus import sanitise_text
from armlog.llm.pre_tokens import find_pre_token_starts
from armlog.llm.ragged import Ragged
from armlog.llm.tasks import apply_arrow_udf, to_struct_array
from armlog.llm.vocabulary import ID_TYPE, Vocabulary

# A scan that starts inside a pre-token can be wrong only up to the end of a contraction such as
# 'll. Likewise, a contraction that is truncated at the end of a chunk is split incorrectly.
_BOUNDARY_MARGIN_CHARS = 3
_CHUNK_KEYS = ["document", "chunk"]


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (octet_length(token_ids) / ID_TYPE.itemsize).cast("long")


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 2**14,
    overlap_chars: int = 128,
) -> DataFrame:
    """Encode each row of ``docs_df``, returning only its ``doc_id`` and ``token_ids``.

    The token ids do not depend on the chunk size or overlap: if one pre-token spans an entire
    overlap, the two chunks are merged into one segment. A null text yields no token ids. Rows with
    a duplicate or null ``doc_id`` are encoded like any other.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    token_ids = apply_arrow_udf(
        partial(_encode, broadcast_vocab), "binary", "text"
    ).alias("token_ids")
    texts = docs_df.select("doc_id", sanitise_text().alias("text"))
    is_long = (octet_length("text") > chunk_chars) & (length("text") > chunk_chars)

    chunks = _split_into_chunks(texts.where(is_long), chunk_chars, overlap_chars)
    segments_df = _stitch_chunks(chunks, chunk_chars, overlap_chars)
    reassembled_df = (
        segments_df.select("document", "copies", "piece", token_ids)
        .groupBy("document", "copies")
        .agg(_concat_ordered("token_ids", "piece"))
        .select("document.doc_id", "token_ids", explode(sequence(lit(1), "copies")))
    )
    return (
        texts.where(~is_long)
        .select("doc_id", token_ids)
        .union(reassembled_df.drop("col"))
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to raw bytes.

    Null yields no bytes. The result is only guaranteed to be valid UTF-8 for a complete text.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    return apply_arrow_udf(partial(_decode, broadcast_vocab), "binary", token_ids)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each distinct row into numbered, repartitioned chunks with its number of copies."""
    document_key = struct("doc_id", md5("text").alias("digest")).alias("document")
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0).alias(
        "parts"
    )

    def append_overlap(part: Column, index: Column) -> Column:
        return concat_ws("", part, substring(get("parts", index + 1), 1, overlap_chars))

    chunks = posexplode(transform("parts", append_overlap)).alias("chunk", "text")
    repartitioned_df = (
        texts.select(document_key, parts)
        .select("document", chunks)
        .repartition(*_CHUNK_KEYS)
    )
    return repartitioned_df.groupBy(*_CHUNK_KEYS, "text").agg(
        count("*").alias("copies")
    )


def _stitch_chunks(
    chunks: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return the text between consecutive split points as numbered segments.

    Only boundary offsets are shuffled to find the split points, so a chunk with a split point at
    both ends stays in its partition.
    """
    find_boundaries = partial(_find_overlap_boundaries, chunk_chars, overlap_chars)
    boundaries = apply_arrow_udf(
        find_boundaries, "struct<head: array<int>, tail: array<int>>", "text"
    )
    chunk_window = Window.partitionBy("document").orderBy("chunk")
    shared_boundaries = array_intersect(
        "boundaries.head", lag("boundaries.tail").over(chunk_window)
    )
    split_point = when(col("chunk") == 0, 0).otherwise(array_min(shared_boundaries))
    split_points_df = (
        chunks.select(*_CHUNK_KEYS, boundaries.alias("boundaries"))
        .select(*_CHUNK_KEYS, split_point.alias("seam"))
        .withColumn("next_seam", lead("seam", default=0).over(chunk_window))
        .withColumn("piece", count("seam").over(chunk_window))
    )
    start = zeroifnull("seam")
    end = chunk_chars + zeroifnull("next_seam")
    trimmed_df = chunks.join(split_points_df, _CHUNK_KEYS).withColumn(
        "text", substring("text", start + 1, end - start)
    )
    is_complete_segment = present("seam", "next_seam")
    grouped_fragments = trimmed_df.where(~is_complete_segment).groupBy(
        "document", "copies", "piece"
    )
    merged_df = grouped_fragments.agg(_concat_ordered("text", "chunk"))
    return (
        trimmed_df.where(is_complete_segment)
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _concat_ordered(col_name: str, order_by: str) -> Column:
    return expr(f"listagg({col_name}) WITHIN GROUP (ORDER BY {order_by})").alias(
        col_name
    )


def _find_overlap_boundaries(
    chunk_chars: int, overlap_chars: int, chunks: pa.Array
) -> pa.Array:
    """Find the candidate split points in each chunk's head and tail overlaps.

    A segment must not end in whitespace, because how whitespace is split depends on the next
    character.
    """
    starts, is_space = find_pre_token_starts(chunks)
    can_split = starts.values & ~np.roll(is_space, 1)
    boundaries = Ragged(starts.positions, starts.offsets).where(can_split)
    is_before_end_margin = (
        boundaries.values < starts.lengths[boundaries.rows] - _BOUNDARY_MARGIN_CHARS
    )

    def get_boundaries_in_overlap(start: int) -> pa.Array:
        relative_positions = (boundaries.values - start).astype(np.int32)
        in_overlap = (
            is_before_end_margin
            & (relative_positions > _BOUNDARY_MARGIN_CHARS)
            & (relative_positions < overlap_chars)
        )
        return (
            Ragged(relative_positions, boundaries.offsets).where(in_overlap).to_lists()
        )

    return to_struct_array(
        head=get_boundaries_in_overlap(0), tail=get_boundaries_in_overlap(chunk_chars)
    )


def _encode(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    return vocabulary.value.encode(texts)


def _decode(vocabulary: Broadcast, token_ids: pa.Array) -> pa.Array:
    return vocabulary.value.decode(token_ids)
