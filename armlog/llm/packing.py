"""Pack tokenised documents into fixed-length training sequences by concatenating and splitting.

The first pass computes each document's offset within its partition and materialises the result so
that the order is stable. Prefix sums over the partition totals then give global offsets, and the
second pass splits documents at every multiple of the sequence length. Tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from armlog.llm.bpe import encode_documents, token_count
from armlog.llm.corpus import save
from armlog.llm.ragged import lengths_to_offsets
from armlog.llm.tasks import prepare_session
from armlog.llm.vocabulary import ID_TYPE, Vocabulary

SEQUENCE_LENGTH = 1024

# Chunked encoding needs a shuffle, so use it only for texts long enough to cause straggler tasks.
_CHUNK_CHARS = 2**20


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise the ``text`` column, treating null as empty, and apply ``pack_documents``."""
    return pack_documents(
        encode_documents(docs, vocabulary, _CHUNK_CHARS), sequence_length, end_id
    )


def pack_documents(
    tokenised_docs: DataFrame, sequence_length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    ``tokenised_docs`` must have ``doc_id`` and binary-packed ``token_ids``; other columns are
    ignored. Every row is treated as a document, even if its id is null or duplicated. ``end_id`` is
    appended to each, so a document with null or empty ``token_ids`` consists of that token alone.
    Documents are concatenated in input partition and row order; sort or shuffle the input first to
    control it. Only the last sequence can be shorter than ``sequence_length``.

    Each segment holds ``length`` ``token_ids`` beginning at ``start`` in a document of
    ``doc_tokens`` tokens, and is located at ``offset`` in sequence ``sequence_id``. All indices are
    zero-based.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_session(tokenised_docs.sparkSession)
    terminated_ids = concat(
        coalesce("token_ids", lit(b"")), _pack_token_id(end_id)
    ).alias("token_ids")
    docs = tokenised_docs.select(col("doc_id").cast("long"), terminated_ids)
    schema = "doc_id long, token_ids binary, part long, end_in_part long"
    docs_with_offsets = save(docs.mapInArrow(_add_local_offsets, schema))

    doc_tokens = token_count("token_ids")
    global_offset = col("part_offset") + col("end_in_part") - doc_tokens
    sequence_ids = sequence(
        call_function("div", global_offset, lit(sequence_length)),
        call_function("div", global_offset + doc_tokens - 1, lit(sequence_length)),
    )
    window_start = col("sequence_id") * sequence_length - global_offset
    start = greatest(window_start, lit(0))
    length = least(window_start + sequence_length, doc_tokens) - start
    segment = substring(
        "token_ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
    )
    return (
        docs_with_offsets.join(_partition_offsets(docs_with_offsets), "part")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            doc_tokens.alias("doc_tokens"),
            "sequence_id",
            (start - window_start).alias("offset"),
            segment.alias("token_ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate the segments from ``pack_documents`` into one row per sequence.

    Each row has ``n_tokens``, ``boundaries`` and ``token_ids``. A short sequence is padded to
    ``sequence_length`` unless its own length is a power of two.
    """
    boundary = struct("offset", "doc_id", "start", "length")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(boundary)).alias("boundaries"),
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
    )
    n_bytes = lit(sequence_length * ID_TYPE.itemsize)
    padded = call_function("rpad", "token_ids", n_bytes, _pack_token_id(pad_id))
    token_ids = when(bit_count("n_tokens") == 1, col("token_ids")).otherwise(padded)
    return sequences.withColumn("token_ids", token_ids)


def _pack_token_id(token_id: int) -> Column:
    return lit(np.array(token_id, ID_TYPE).tobytes())


def _add_local_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        n_tokens = pc.binary_length(batch["token_ids"]).to_numpy() // ID_TYPE.itemsize
        offsets = running_total + lengths_to_offsets(n_tokens)
        running_total = offsets[-1]
        batch = batch.append_column("part", pa.repeat(partition_id, len(batch)))
        yield batch.append_column("end_in_part", pa.array(offsets[1:]))


def _partition_offsets(docs_with_offsets: DataFrame) -> DataFrame:
    """Return each partition's starting token offset. One row per partition is safe to broadcast."""
    totals = docs_with_offsets.groupBy("part").agg(F.max("end_in_part").alias("total"))
    totals = totals.toArrow().sort_by("part")
    offsets = {
        "part": totals["part"],
        "part_offset": lengths_to_offsets(totals["total"].to_numpy())[:-1],
    }
    return broadcast(docs_with_offsets.sparkSession.createDataFrame(pa.table(offsets)))
