"""Near-duplicate detection within tiles: small groups of documents compared in a single task.

Each tile is processed in two passes. The first uses sketches to find candidate pairs that share an
LSH band and whose estimated similarity may reach the threshold. The second joins in only those
documents' texts and verifies the pairs on their full shingle sets. Pairs are never materialised as
rows: the output is a spanning forest.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from armlog.llm import hyperminhash
from armlog.llm.ragged import Ragged
from armlog.llm.tasks import map_groups
from armlog.llm.words import shingle_sets


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard ``threshold`` on sets of ``width``-word shingles."""

    width: int
    threshold: float

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_links_within_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) between components connected within a tile.

    ``tiles`` has ``tile``, ``doc_id`` and the document's current ``component``.
    ``candidates`` has each ``doc_id`` with its ``n_shingles``, ``registers`` and ``text``.
    """
    sketches = candidates.select("doc_id", "n_shingles", "registers")
    screened = map_groups(
        tiles.select("tile", "doc_id", "component").join(sketches, "doc_id"),
        "tile",
        partial(_screen_candidate_pairs, similarity),
        "tile long, doc_id long, component long, partners binary",
    )
    with_texts = screened.join(candidates.select("doc_id", "text"), "doc_id")
    return map_groups(
        with_texts,
        "tile",
        partial(_verify_candidate_pairs, similarity),
        "node long, parent long",
    )


def decode_registers(column: pa.Array) -> np.ndarray:
    """Decode a binary column into a register matrix with one sketch per row."""
    values = Ragged.from_binary(column, hyperminhash.REGISTER_TYPE).values
    return values.reshape(len(column), hyperminhash.N_BUCKETS)


def _screen_candidate_pairs(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return the documents in any candidate pair, each with a bitmap of its earlier partners."""
    tile = tile.sort_by("doc_id")
    registers = decode_registers(tile["registers"].combine_chunks())
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy()
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_band_width(similarity.threshold)
    )
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for row in range(1, len(tile)):
        should_compare = (band_keys[:row] == band_keys[row]).any(axis=1) & (
            components[:row] != components[row]
        )
        if len(others := np.flatnonzero(should_compare)):
            estimates = hyperminhash.estimate_jaccard(
                registers[row], registers[others], sizes[row], sizes[others]
            )
            is_candidate[row, others] = hyperminhash.may_reach_threshold(
                *estimates, similarity.threshold
            )
    has_candidate = is_candidate.any(axis=0) | is_candidate.any(axis=1)
    bitmaps = map(
        bytes, np.packbits(is_candidate[has_candidate][:, has_candidate], axis=1)
    )
    candidate_docs = tile.select(["tile", "doc_id", "component"]).filter(has_candidate)
    return candidate_docs.append_column("partners", pa.array(bitmaps, pa.binary()))


def _verify_candidate_pairs(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    tile = tile.sort_by("doc_id")
    doc_shingles = shingle_sets(tile["text"].combine_chunks(), similarity.width)
    distinct, inverse = np.unique(doc_shingles.values, return_inverse=True)
    shingle_ids = np.split(inverse, doc_shingles.offsets[1:-1])
    sizes = doc_shingles.lengths
    components = tile["component"].to_numpy()
    labels = components.copy()
    in_current_doc = np.zeros(len(distinct), bool)
    for row, bitmap in enumerate(tile["partners"].to_numpy()):
        is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(tile))
        others = np.flatnonzero(is_candidate & (labels != labels[row]))
        in_current_doc[shingle_ids[row]] = True
        n_shared = np.array(
            [
                np.count_nonzero(in_current_doc[shingle_ids[other]])
                for other in others.tolist()
            ]
        )
        in_current_doc[shingle_ids[row]] = False
        if len(
            matches := others[
                similarity.reached(n_shared, sizes[row] + sizes[others] - n_shared)
            ]
        ):
            merge_mask = np.isin(labels, labels[[row, *matches]])
            labels[merge_mask] = labels[merge_mask].min()
    is_relabelled = labels != components
    return pa.table(
        {"node": components[is_relabelled], "parent": labels[is_relabelled]}
    )
