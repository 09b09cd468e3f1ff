"""Linear-time counting of the shingles each document shares with other connected components.

A document's overlap with any single document in another component is at most its overlap with their
union. The count therefore gives an upper bound on those similarities without pairwise comparisons.

Shingles are pre-aggregated within blocks of documents, so a very common shingle is shuffled only
once per block. They are shuffled as packed arrays, one per block and hash partition.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from armlog.llm.ragged import Ragged
from armlog.llm.tasks import map_groups
from armlog.llm.words import shingle_sets

_SHINGLES_PER_PARTITION = 2**21


def count_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with ``n_shared``, its count of cross-component shingles.

    ``docs`` must have ``doc_id``, ``text``, ``n_shingles`` and ``component`` columns.
    """
    n_shingles = docs.agg(F.sum("n_shingles")).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(math.ceil(n_shingles / _SHINGLES_PER_PARTITION), shuffle_partitions)
    blocks = docs.withColumn("block", pmod(xxhash64("doc_id"), lit(n_parts)))
    summarise = partial(_summarise_block, width, n_parts)
    summaries = map_groups(
        blocks, "block", summarise, "origin long, part long, entries binary"
    )
    shared_shingles = map_groups(
        summaries,
        "part",
        _find_cross_component_shingles,
        "origin long, shingles binary",
    )
    cogrouped = blocks.groupBy("block").cogroup(shared_shingles.groupBy("origin"))
    return cogrouped.applyInArrow(
        partial(_count_cross_component_shingles, width), "doc_id long, n_shared long"
    )


def _component_bounds(
    shingles: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> np.ndarray:
    """Return one (shingle, min component, max component) row per distinct shingle, sorted."""
    order = np.argsort(shingles)
    distinct, starts = np.unique(shingles[order], return_index=True)
    group_min = np.minimum.reduceat(min_ids[order], starts)
    return np.column_stack(
        [distinct, group_min, np.maximum.reduceat(max_ids[order], starts)]
    )


def _summarise_block(width: int, n_parts: int, block: pa.Table) -> pa.Table:
    doc_shingles = shingle_sets(block["text"].combine_chunks(), width)
    components = block["component"].to_numpy()[doc_shingles.rows]
    entries = _component_bounds(
        doc_shingles.values.view(np.int64), components, components
    )
    entries = entries[np.argsort(entries[:, 0] % n_parts)]
    part_ids, starts = np.unique(entries[:, 0] % n_parts, return_index=True)
    packed = Ragged(entries.ravel(), 3 * np.append(starts, len(entries))).to_binary()
    origin = pa.repeat(block["block"][0], len(part_ids))
    return pa.table({"origin": origin, "part": part_ids, "entries": packed})


def _find_cross_component_shingles(part: pa.Table) -> pa.Table:
    """For each source block, return its shingles that occur in more than one component."""
    packed = Ragged.from_binary(part["entries"].combine_chunks(), np.int64)
    shingles, min_ids, max_ids = packed.values.reshape(-1, 3).T
    distinct, global_min, global_max = _component_bounds(shingles, min_ids, max_ids).T
    is_shared = (global_min != global_max)[np.searchsorted(distinct, shingles)]
    shared_shingles = Ragged(shingles, packed.offsets // 3).where(is_shared)
    return pa.table({"origin": part["origin"], "shingles": shared_shingles.to_binary()})


def _count_cross_component_shingles(
    width: int, block: pa.Table, crossing: pa.Table
) -> pa.Table:
    doc_shingles = shingle_sets(block["text"].combine_chunks(), width)
    shared_shingles = Ragged.from_binary(
        crossing["shingles"].combine_chunks(), np.uint64
    ).values
    n_shared = doc_shingles.where(np.isin(doc_shingles.values, shared_shingles)).lengths
    return pa.table({"doc_id": block["doc_id"], "n_shared": n_shared})
