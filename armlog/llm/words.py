"""Word tokenisation and hashing for batches of texts.

Words are delimited by ASCII whitespace. Comparison is case-insensitive for A-Z and exact for all
other characters.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from armlog.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Constants of the SplitMix64 generator, all of which are odd.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    mixed = values.astype(np.uint64) + _SPLITMIX_INCREMENT
    mixed = (mixed ^ (mixed >> 30)) * _SPLITMIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _SPLITMIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def code_points(data: np.ndarray | bytes) -> np.ndarray:
    """Decode UTF-8 bytes to an array of Unicode code points."""
    return np.frombuffer(bytes(data).decode().encode("utf-32-le"), "<u4")


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the characters, calling it only once per distinct character."""
    counts = np.bincount(codepoints)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [func(chr(codepoint)) for codepoint in np.flatnonzero(counts)]
    return lookup.take(codepoints)


def word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the UTF-8 bytes of ``texts``."""
    in_word = _is_non_whitespace(texts.values)
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[texts.offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the words of each text, returning the indices and the UTF-8 dictionary."""
    data = Ragged.from_binary(pc.ascii_lower(texts))
    starts, ends = word_bounds(data)
    words = Ragged(
        data.values[_is_non_whitespace(data.values)], lengths_to_offsets(ends - starts)
    )
    encoded = words.to_binary().dictionary_encode()
    indices = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, data.offsets))
    return indices, encoded.dictionary


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of every word in each text."""
    words, vocabulary = split_words(texts)
    return Ragged(hash_binary_values(vocabulary)[words.values], words.offsets)


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of every sliding window of ``width`` values in each row, in order."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes *= _SPLITMIX_INCREMENT
        hashes += words.values[shift : shift + n_windows]
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged(
        mix64(hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def window_hashes_at(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the same hashes as ``window_hashes``, but only for the windows at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(width):
        hashes *= _SPLITMIX_INCREMENT
        hashes += words[shift:].take(starts)
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = word_hashes(texts)
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = window_hashes(
        Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
