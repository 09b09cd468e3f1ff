"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraphs.

A paragraph is a line that is not blank, without the white space around it. Its 64-bit digest is
added to one cell in each of three subtables. A cell holds a count, a sum of digests and a sum of
their checksums. When one version's table is subtracted from another's, all common paragraphs
cancel, however many they are. A cell left with a single paragraph gives its digest away, and taking
that out of its other cells frees more. If this peeling stalls, tables of twice the size are tried.

The order of paragraphs does not count, but their repeats do. A null text is an empty one. All
functions here map columns to a column, so rows and other columns stay as they are.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from armlog.llm.corpus import sanitise_text
from armlog.llm.ragged import Ragged, lengths_to_offsets
from armlog.llm.tasks import apply_arrow_udf, to_struct_array
from armlog.llm.words import hash_binary_values, mix64

FINGERPRINT_CELLS = 24
DIFF_SCHEMA = (
    "struct<likeness: double, removed: array<long>, added: array<long>, cells: long>"
)

_N_SUBTABLES = 3
_COUNT, _DIGESTS, _CHECKSUMS = _FIELDS = range(3)


def fingerprint(text: Column | str) -> Column:
    """The table of ``CELLS`` cells for ``text``, in base64. Equal texts have equal fingerprints."""
    return apply_arrow_udf(_compute_fingerprints, "string", sanitise_text(text))


def paragraph_digests(text: Column | str) -> Column:
    """The digest of each paragraph of ``text``, in order, to tell which ones a difference names."""
    return apply_arrow_udf(_compute_digest_lists, "array<long>", sanitise_text(text))


def difference(old_text: Column | str, new_text: Column | str) -> Column:
    """How two versions differ, as a struct of type ``DIFFERENCE``.

    ``removed`` and ``added`` are the digests of the paragraphs that only one version has, and
    ``cells`` is the table size that recovered them. ``likeness`` is the share of both versions'
    paragraphs that are common to them; it is 1 if neither has any.
    """
    return apply_arrow_udf(
        _diff_text_batch, DIFF_SCHEMA, sanitise_text(old_text), sanitise_text(new_text)
    )


def diff_fingerprints(
    old_fingerprint: Column | str, new_fingerprint: Column | str
) -> Column:
    """The ``difference`` of two versions of which only the fingerprints are at hand.

    It is null where they differ too much for the tables, so that the texts are needed. A null
    fingerprint stands for an empty text.
    """
    return apply_arrow_udf(
        _diff_fingerprint_batch, DIFF_SCHEMA, old_fingerprint, new_fingerprint
    )


def _hash_paragraphs(texts: pa.Array) -> Ragged:
    """Repeats of a paragraph are numbered, as equal digests could never be peeled apart."""
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten()).cast(pa.binary())
    hashes = Ragged(hash_binary_values(trimmed), lines.offsets.to_numpy())
    paragraphs = hashes.where(pc.binary_length(trimmed).to_numpy() > 0)
    keys = paragraphs.values ^ mix64(paragraphs.rows)
    _, n_repeats = np.unique(keys, return_counts=True)
    repeats = Ragged(np.argsort(keys, kind="stable"), lengths_to_offsets(n_repeats))
    paragraphs.values[repeats.values] += repeats.positions.astype(np.uint64)
    return Ragged(mix64(paragraphs.values), paragraphs.offsets)


def _update_tables(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    """Add each digest to the table of its row, or take it out if its sign is -1. Sums wrap."""
    width = tables.shape[1] // _N_SUBTABLES
    fields = signs.astype(np.uint64) * np.stack(
        [np.ones_like(digests), digests, mix64(digests)]
    )
    for subtable in range(_N_SUBTABLES):
        cells = subtable * width + (mix64(digests + (subtable + 1)) % width).astype(
            np.int64
        )
        for field in _FIELDS:
            np.add.at(tables[:, :, field], (rows, cells), fields[field])


def _build_tables(digests: Ragged, cells: int) -> np.ndarray:
    tables = np.zeros((len(digests), cells, len(_FIELDS)), "<u8")
    _update_tables(
        tables, digests.rows, digests.values, np.ones(len(digests.values), np.int64)
    )
    return tables


def _peel_tables(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tables could be emptied, and what they held as rows of (table, sign, digest)."""
    found = [np.empty((0, 3), np.int64)]
    # Every pass empties a cell for good, unless the table is corrupt.
    for _ in range(tables.shape[1]):
        counts = tables[:, :, _COUNT]
        rows, cells = np.nonzero(np.abs(counts.view(np.int64)) == 1)
        signs = counts[rows, cells]
        digests = signs * tables[rows, cells, _DIGESTS]
        is_pure = mix64(digests) == signs * tables[rows, cells, _CHECKSUMS]
        if not is_pure.any():
            break
        entries = np.column_stack([rows, signs.view(np.int64), digests.view(np.int64)])[
            is_pure
        ]
        _, once = np.unique((digests ^ mix64(rows))[is_pure], return_index=True)
        found.append(entries := entries[once])
        _update_tables(
            tables, entries[:, 0], entries[:, 2].astype(np.uint64), -entries[:, 1]
        )
    emptied = ~tables.any(axis=(1, 2))
    entries = np.concatenate(found)
    return emptied, entries[emptied[entries[:, 0]]]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    tables = _build_tables(_hash_paragraphs(texts), FINGERPRINT_CELLS)
    return pa.array([base64.b64encode(table) for table in tables], pa.string())


def _compute_digest_lists(texts: pa.Array) -> pa.Array:
    digests = _hash_paragraphs(texts)
    return Ragged(digests.values.view(np.int64), digests.offsets).to_lists()


def _diff_text_batch(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    old = _hash_paragraphs(old_texts)
    new = _hash_paragraphs(new_texts)
    cells, found = np.zeros(len(old), np.int64), []
    pending = np.arange(len(old))
    size = FINGERPRINT_CELLS
    while len(pending):
        chosen = Ragged(pending, np.arange(len(pending) + 1))
        subtracted = _build_tables(chosen.expand(new), size) - _build_tables(
            chosen.expand(old), size
        )
        emptied, entries = _peel_tables(subtracted)
        entries[:, 0] = pending[entries[:, 0]]
        found.append(entries)
        cells[pending] = size
        pending, size = pending[~emptied], 2 * size
    return _build_diff_structs(np.concatenate(found), old.lengths + new.lengths, cells)


def _diff_fingerprint_batch(
    old_fingerprints: pa.Array, new_fingerprints: pa.Array
) -> pa.Array:
    old = _decode_fingerprints(old_fingerprints)
    new = _decode_fingerprints(new_fingerprints)
    n_paragraphs = (old + new)[:, :, _COUNT].sum(axis=1) // _N_SUBTABLES
    emptied, entries = _peel_tables(new - old)
    report = _build_diff_structs(
        entries, n_paragraphs, np.full(len(old), FINGERPRINT_CELLS)
    )
    return report.take(pa.array(np.arange(len(old)), mask=~emptied))


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    empty = bytes(8 * FINGERPRINT_CELLS * len(_FIELDS))
    data = b"".join(
        base64.b64decode(text) if text else empty for text in fingerprints.to_pylist()
    )
    return np.frombuffer(data, "<u8").reshape(
        len(fingerprints), FINGERPRINT_CELLS, len(_FIELDS)
    )


def _build_diff_structs(
    entries: np.ndarray, n_paragraphs: np.ndarray, cells: np.ndarray
) -> pa.Array:
    rows, signs, digests = entries[np.lexsort((entries[:, 2], entries[:, 0]))].T
    differing = Ragged(digests, np.searchsorted(rows, np.arange(len(cells) + 1)))
    return to_struct_array(
        likeness=1 - differing.lengths / np.maximum(n_paragraphs, 1),
        removed=differing.where(signs < 0).to_lists(),
        added=differing.where(signs > 0).to_lists(),
        cells=cells,
    )
