"""Near-duplicate detection: HyperMinHash LSH finds candidates, and full shingle sets verify them.

1. Sketch every text. Documents with identical shingle sets are represented by the smallest id.
2. Split the registers into LSH bands. The smallest id in a bucket is its hub, and all buckets with
   the same hub form a neighbourhood, so a pair that collides in many bands is compared only once.
3. Split each neighbourhood into tiles of bounded size, each including the hub, and compute connected
   components from the edges within the tiles. This fully resolves neighbourhoods that fit in one
   tile, and connects a large cluster of near-identical documents in linear time.
4. If a larger neighbourhood still spans several components, prune the documents that cannot match
   any other component. Then compare those outside the largest component with all the rest, again
   in tiles. This is the only step that can scale superlinearly, which happens when a very large
   group of documents shares the same content but falls just below the similarity threshold.

Bucket sizes are not capped, and no edge is based on an estimate alone. The false negative rate is
about 1e-8 for a pair exactly at the threshold, and far lower for more similar pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from armlog.functions.values import varies
from armlog.llm import hyperminhash
from armlog.llm.components import connected_components, relabel
from armlog.llm.corpus import (
    disable_broadcast,
    deduplicate_by_key,
    save,
    sanitise_text,
    working_tables,
)
from armlog.llm.ragged import Ragged
from armlog.llm.shared_shingles import count_shared_shingles
from armlog.llm.tasks import map_batches
from armlog.llm.tiles import Similarity, find_links_within_tiles, decode_registers
from armlog.llm.words import shingle_sets

_TILE_SHINGLES = 2**20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_docs: int = 256,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is marked as ``kept``. A text shorter than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words are never linked. Rows with the same id are deduplicated by taking
    the maximum text; rows with a null id and all other columns are ignored. ``tile_docs`` controls
    task size and does not affect the result.
    """
    return _assign_components(
        deduplicate_by_key(docs), Similarity(shingle_words, threshold), tile_docs
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_docs: int = 256,
) -> DataFrame:
    """Return one row per document that ``group_near_duplicates`` keeps, plus rows with a null id."""
    docs = deduplicate_by_key(docs)
    groups = _assign_components(docs, Similarity(shingle_words, threshold), tile_docs)
    duplicate_ids = disable_broadcast(groups.where(~col("kept")).select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, tile_docs: int
) -> DataFrame:
    band_width = hyperminhash.choose_band_width(similarity.threshold)
    texts = docs.select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    ).dropna()
    with working_tables(docs.sparkSession) as save_result:
        schema = "doc_id long, n_shingles long, digest binary, registers binary"
        sketches = save(
            map_batches(texts, partial(_sketch_batch, similarity.width), schema)
        )
        representatives = save(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        members = save(_build_neighbourhoods(representatives, similarity, band_width))
        candidates = save(
            representatives.join(members, "doc_id", "left_semi").join(
                disable_broadcast(texts), "doc_id"
            )
        )
        components = _find_components(members, candidates, similarity, tile_docs)

        representative_ids = representatives.select(
            "digest", col("doc_id").alias("original")
        )
        labelled_docs = sketches.join(representative_ids, "digest", "left").select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("component_id")
        )
        groups = relabel(labelled_docs, "component_id", components)
        return save_result(
            groups.withColumn("kept", col("doc_id") == col("component_id"))
        )


def _sketch_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles = shingle_sets(batch["text"], width)
    registers = hyperminhash.sketch(shingles)
    offsets = np.arange(len(shingles) + 1) * hyperminhash.N_BUCKETS
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": shingles.lengths,
            "digest": [
                xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))
            ],
            "registers": Ragged(registers.ravel(), offsets).to_binary(),
        }
    )


def _assign_lsh_buckets(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = hyperminhash.compute_band_keys(decode_registers(batch["registers"]), width)
    rows = batch.drop_columns("registers").take(
        np.arange(len(batch)).repeat(keys.shape[1])
    )
    return rows.append_column("bucket", pa.array(keys.ravel()))


def _build_neighbourhoods(
    representatives: DataFrame, similarity: Similarity, band_width: int
) -> DataFrame:
    """Return a (``doc_id``, ``n_shingles``, ``hub``) row per neighbourhood member, hub included."""
    # Skip sets too small to reach the threshold even against a superset with one extra shingle.
    is_large_enough = similarity.reached(col("n_shingles"), col("n_shingles") + 1)
    sketches = representatives.where(is_large_enough).select(
        "doc_id", "n_shingles", "registers"
    )
    schema = "doc_id long, n_shingles long, bucket long"
    bands = map_batches(sketches, partial(_assign_lsh_buckets, band_width), schema)
    buckets = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), count("*").alias("n")
    )
    hubs = save(buckets.where("n > 1").drop("n"))
    return bands.join(disable_broadcast(hubs), "bucket").drop("bucket").distinct()


def _find_components(
    members: DataFrame, candidates: DataFrame, similarity: Similarity, tile_docs: int
) -> DataFrame:
    """Compute connected components from the similarity edges within each neighbourhood."""
    n_tiles = _n_blocks(count("*"), F.sum("n_shingles"), tile_docs).alias("n_tiles")
    tile_counts = save(members.groupBy("hub").agg(n_tiles))
    all_tiles = sequence(lit(0), col("n_tiles") - 1)
    assigned_tile = array(_block_id(col("n_tiles")))
    tile_indices = when(col("doc_id") == col("hub"), all_tiles).otherwise(assigned_tile)
    members = members.withColumn("component", col("doc_id"))
    tiles = members.join(tile_counts, "hub").withColumn("number", explode(tile_indices))
    tiles = tiles.withColumn("tile", xxhash64("hub", "number"))
    components = connected_components(
        find_links_within_tiles(tiles, candidates, similarity)
    )

    multi_tile_members = members.join(
        tile_counts.where("n_tiles > 1"), "hub", "left_semi"
    )
    labelled_members = save(relabel(multi_tile_members, "component", components))
    unresolved_hubs = save(
        labelled_members.groupBy("hub")
        .agg(varies("component").alias("varies"))
        .where("varies")
    )
    if unresolved_hubs.isEmpty():
        return components
    eligible_members = _prune_candidates(
        labelled_members.join(unresolved_hubs, "hub", "left_semi"),
        candidates,
        similarity,
    )
    edges = find_links_within_tiles(
        _tiles_across(eligible_members, tile_docs), candidates, similarity
    )
    return connected_components(edges.union(components))


def _prune_candidates(
    crowds: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    The similarity upper bound assumes that all of a member's shared shingles occur in the smallest
    other eligible member.
    """
    docs = crowds.select("doc_id", "component").distinct()
    texts = save(docs.join(candidates.select("doc_id", "n_shingles", "text"), "doc_id"))
    n_shared = col("n_shared")
    n_shingles = col("n_shingles")
    shared_counts = crowds.join(
        count_shared_shingles(texts, similarity.width), "doc_id"
    )
    eligible_members = save(
        shared_counts.where(similarity.reached(n_shared, n_shingles))
    )
    min_sizes = save(
        eligible_members.groupBy("hub").agg(F.min(n_shingles).alias("smallest"))
    )
    min_union_size = n_shingles + col("smallest") - n_shared
    return save(
        eligible_members.join(min_sizes, "hub").where(
            similarity.reached(n_shared, min_union_size)
        )
    )


def _tiles_across(crowds: DataFrame, tile_docs: int) -> DataFrame:
    """Build tiles of two blocks each, so that every cross-component pair of members is compared.

    Members outside a neighbourhood's largest component are hash-partitioned into the first (outer)
    blocks, and the rest into the remaining (inner) blocks. Inner blocks belong to one component, so
    they do not need to be compared with each other.
    """
    aggregates = count("*").alias("n"), F.sum("n_shingles").alias("weight")
    largest = F.max(struct("n", "component", "weight"))
    n_outer_docs = F.sum("n") - largest["n"]
    n_outer_shingles = F.sum("weight") - largest["weight"]
    layout = crowds.groupBy("hub", "component").agg(*aggregates).groupBy("hub")
    layout = layout.agg(
        largest["component"].alias("largest"),
        _n_blocks(n_outer_docs, n_outer_shingles, tile_docs).alias("n_outer"),
        _n_blocks(largest["n"], largest["weight"], tile_docs).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    is_in_largest = col("component") == col("largest")
    block = when(is_in_largest, n_outer + _block_id(n_inner)).otherwise(
        _block_id(n_outer)
    )
    n_blocks_to_compare = when(is_in_largest, n_outer).otherwise(n_outer + n_inner)
    tile = xxhash64("hub", least("block", "other"), greatest("block", "other"))
    return (
        crowds.join(save(layout.where(n_outer > 0)), "hub")
        .withColumns(
            {
                "block": block,
                "other": explode(sequence(lit(0), n_blocks_to_compare - 1)),
            }
        )
        .where(col("block") != col("other"))
        .withColumn("tile", tile)
    )


def _n_blocks(n_docs: Column, n_shingles: Column, tile_docs: int) -> Column:
    return least(
        n_docs, ceil(greatest(n_docs / tile_docs, n_shingles / _TILE_SHINGLES))
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "hub"), n_blocks)
