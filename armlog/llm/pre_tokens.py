"""Vectorised pre-tokenisation for byte-level BPE.

The result is equivalent to finding all matches of ``PATTERN``, but is computed from the classes of
adjacent characters, which is several times faster than running the regex. Letters and numbers are
classified by Arrow, which agrees with ``tiktoken`` and ``tokenizers`` on every character.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from armlog.llm.ragged import Ragged, lengths_to_offsets
from armlog.llm.words import code_points, map_characters

# The split pattern that the vocabularies were trained with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CONTRACTIONS = re.findall(r"'(\w+)", PATTERN)
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# ASCII information separators, which Python treats as whitespace but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def find_pre_token_starts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return per-character masks of pre-token starts (grouped by text) and of whitespace."""
    codepoints = code_points(Ragged.from_binary(texts).values)
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    char_classes = map_characters(codepoints, _classify_character, np.int8)
    is_space = char_classes == _SPACE
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; a plain space prefixes the next pre-token.
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[codepoints[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + shift]]
            matches = matches[codepoints[matches + shift] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return Ragged(is_start[:-1], offsets), is_space


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens as UTF-8 bytes, and each text's offset into it."""
    text_bytes = Ragged.from_binary(texts)
    char_offsets = np.flatnonzero(text_bytes.values & 0xC0 != 0x80)
    split_offsets = np.append(
        char_offsets[find_pre_token_starts(texts)[0].values], len(text_bytes.values)
    )
    return Ragged(text_bytes.values, split_offsets).to_binary(), np.searchsorted(
        split_offsets, text_bytes.offsets
    )


@lru_cache(maxsize=2**16)
def _classify_character(character: str) -> int:
    if character.isspace() and character not in _SEPARATORS:
        return _SPACE
    if pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _OTHER
