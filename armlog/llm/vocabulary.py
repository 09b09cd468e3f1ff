"""Byte-level BPE vocabulary with batch encoding and decoding.

Within each pre-token, the adjacent pair that forms the lowest-ranked token is merged, leftmost
first, until no more pairs can be merged. A token's rank is its id. Special tokens are not
supported and are encoded as ordinary text.
"""

import base64
import heapq
import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from armlog.llm.pre_tokens import split_pre_tokens
from armlog.llm.ragged import Ragged

ID_TYPE = np.dtype("<u4")

_NO_TOKEN = np.iinfo(np.int32).max
# Vectorised merging takes one pass per byte, so longer pre-tokens use a heap instead.
_MAX_MATRIX_WIDTH = 128
# Size limit for the per-process cache of the first pre-tokens seen, stored with their ids.
_MAX_CACHE_BYTES = 2 * 2**20


class Vocabulary:
    """Byte-level BPE tokens, with a merge table that maps token pairs to merged tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        self._ranks = ranks
        self._tokens = Ragged.from_binary(pa.array(tokens, pa.binary()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN])
        self._remembered = pa.array([], pa.binary()), pa.array([], pa.binary())

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a local ``.tiktoken`` rank file or a byte-level BPE ``.json`` file."""
        content = Path(path).read_bytes()
        if Path(path).suffix == ".json":
            return cls(_parse_tokenizer_ranks(json.loads(content)))
        fields = content.split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed ``ID_TYPE`` ids. Only distinct, uncached pre-tokens are merged."""
        pre_tokens, offsets = split_pre_tokens(texts)
        cached_pre_tokens, cached_ids = self._remembered
        encoded = pa.concat_arrays([cached_pre_tokens, pre_tokens]).dictionary_encode()
        new_ids = self._merge(
            Ragged.from_binary(encoded.dictionary[len(cached_pre_tokens) :])
        )
        ids = pa.concat_arrays([cached_ids, new_ids.to_binary()])
        if encoded.dictionary.total_values_length <= _MAX_CACHE_BYTES:
            self._remembered = encoded.dictionary, ids
        indices = Ragged(encoded.indices.to_numpy()[len(cached_pre_tokens) :], offsets)
        return indices.expand(Ragged.from_binary(ids)).to_binary()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to concatenated bytes. An unknown id raises an error."""
        return Ragged.from_binary(token_ids, ID_TYPE).expand(self._tokens).to_binary()

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply BPE merges, batching pre-tokens of equal length into a matrix.

        Each merge shortens a row by one, so it moves into the batch for the next smaller width.
        """
        lengths = pre_tokens.lengths
        starts = pre_tokens.offsets[:-1]
        result = np.full(len(pre_tokens.values), _NO_TOKEN, ID_TYPE)
        for row in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            merged = self._merge_by_heap(pre_tokens[row].tobytes())
            result[starts[row] : starts[row] + len(merged)] = merged

        max_width = lengths[lengths <= _MAX_MATRIX_WIDTH].max(initial=0)
        row_starts = np.empty((0, 1), np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width, None]
            row_starts = np.vstack([row_starts, new_starts])
            ids = np.vstack(
                [ids, self._byte_ids[pre_tokens.values[new_starts + columns]]]
            )
            ranks = self._pair_ranks(ids)
            rows = np.arange(len(ids))
            merge_pos = ranks.argmin(axis=1)
            done = ranks[rows, merge_pos] == _NO_TOKEN
            result[row_starts[done] + columns] = ids[done]
            ids[rows, merge_pos] = ranks[rows, merge_pos]
            row_starts = row_starts[~done]
            keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
            ids = ids[keep_mask].reshape(len(row_starts), width - 1)
        return Ragged(result, pre_tokens.offsets).where(result != _NO_TOKEN)

    def _pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the rank of each id merged with its right neighbour, or ``_NO_TOKEN`` if none."""
        ranks = np.full(ids.shape, _NO_TOKEN)
        pairs = ids[:, :-1] << 32 | ids[:, 1:]
        ranks[:, :-1] = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        return ranks

    def _merge_by_heap(self, data: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(data))}
        start_by_end = {start + 1: start for start in range(len(data))}
        heap = []

        def push_candidate(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, len(data)):
            push_candidate(middle)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[data[start:end]] for start, end in end_by_start.items()]


def load_named_vocabulary(
    file_name: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a vocabulary file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def _parse_tokenizer_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Parse token ranks from a ``tokenizers`` file, which encodes bytes as printable characters."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    is_plain = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        not is_plain
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer.get("normalizer")
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if any(
        model["vocab"][first] >= model["vocab"][second]
        for first, second in pairwise(merged)
    ):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
