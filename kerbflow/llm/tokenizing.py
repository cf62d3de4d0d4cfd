"""Byte-level BPE encoding that sends each distinct pre-token to the tokenizers library once.

A byte-level tokenizer splits text into pre-tokens and encodes each one independently. This module
splits only at boundaries that can be determined from adjacent ASCII bytes. Boundaries that require
Unicode tables are left to the library, so the token ids always match the library's output.
"""

import functools
import json
import os
import pickle
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)

# An encoder's cache stops growing once the cached pre-tokens reach roughly this size.
MEMORY_BYTES = 8 * 2**20

_PRE_TOKENS_PER_CALL = 2048
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_CUT_BEFORE, _CUT_BETWEEN = 1, 2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BytePairEncoder:
    """BPE encoder loaded from the tokenizer JSON at ``path``, which is only needed on the driver.

    It does not add special tokens, truncate or pad. Special tokens that appear in the text are
    encoded as their ids, matching the library's default.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        _require_byte_level(config, path)
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The vocabulary represents each byte as one character.
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        } | special_tokens
        self.largest_id = max(id_to_token)
        self._bytes_of_id = np.zeros(self.largest_id + 1, np.int32)
        self._bytes_of_id[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        self._cuts = _build_boundary_table(list(special_tokens.values()))
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def id_type(self, *extra_ids: int) -> np.dtype:
        """Return the smallest little-endian dtype that fits the vocabulary and ``extra_ids``."""
        return np.dtype("<u2" if max((self.largest_id, *extra_ids)) < 2**16 else "<u4")

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder. Each Python worker's copy keeps its cache across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts``, appending ``end_id`` to each. Return flat ids and per-text offsets."""
        pre_tokens, offsets = self.pre_tokenize(texts)
        pre_token_ids = self._remembered_pieces(pre_tokens.dictionary).take(
            pre_tokens.indices
        )
        offsets = pre_token_ids.offsets.to_numpy()[offsets]
        ids = np.insert(pre_token_ids.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of ``texts`` and the per-text offsets."""
        data, byte_offsets = flatten_bytes(texts)
        boundary_flags = self._rules(data[:-1], data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        # Ignore byte pairs that span two texts; they do not imply a boundary within either.
        boundary_flags[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= (boundary_flags & _CUT_BEFORE) != 0
        is_boundary[1:-1] |= (boundary_flags & _CUT_BETWEEN) != 0
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = to_binary_array(data, boundaries).view(pa.string())
        return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, byte_offsets)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode ``pre_tokens`` with the library and return the token ids of each."""
        data, offsets = flatten_bytes(pre_tokens)
        # The library is much faster on long strings, so concatenate pre-tokens it will split again.
        first, second = (
            data[np.minimum(offsets[:-1] + i, offsets[1:] - 1)] for i in (0, 1)
        )
        is_chunk_start = (self._rules(first, second) & _CUT_BEFORE) == 0
        is_chunk_start[::_PRE_TOKENS_PER_CALL] = True
        ids = []
        encode = self._tokenizer.encode_batch_fast
        for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL):
            batch_offsets = offsets[start : start + _PRE_TOKENS_PER_CALL + 1]
            chunk_offsets = batch_offsets[
                np.append(is_chunk_start[start : start + _PRE_TOKENS_PER_CALL], True)
            ]
            chunks = (
                to_binary_array(data, chunk_offsets)
                .view(pa.string())
                .to_numpy(False)
                .tolist()
            )
            ids += encode([chunks], is_pretokenized=True, add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._bytes_of_id[ids]), offsets)
        )

    def _rules(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._cuts[first.astype(np.uint16) << 8 | second]

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _remembered_pieces(self, distinct_pre_tokens: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(distinct_pre_tokens, self._known)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known_ids, self.pieces(distinct_pre_tokens.take(misses))]
        )
        if self._known.nbytes < MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, distinct_pre_tokens.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)


class _PickleByValue:
    """Wrapper that unpickles as ``value`` even where its class cannot be imported."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _require_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or not set(ByteLevel.alphabet()).issubset(config["model"]["vocab"])
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")


def _build_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of guaranteed pre-token boundaries before or within each byte pair."""

    def byte_mask(characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters))

    whitespace = byte_mask(string.whitespace.encode())
    punctuation = byte_mask(string.punctuation.encode())
    alphanumeric = byte_mask((string.ascii_letters + string.digits).encode())
    ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
        token[0] for token in special_tokens
    )
    non_whitespace = (np.arange(256) > ord(" ")) & ~byte_mask(ambiguous_bytes)

    # The last character of a whitespace run starts a new pre-token. A space attaches to the
    # following text; any other whitespace character is a pre-token of its own.
    split_before = np.outer(whitespace, non_whitespace)
    split_between = np.outer(whitespace & ~byte_mask(b" "), non_whitespace)
    split_between |= np.outer(alphanumeric | punctuation, whitespace) | np.outer(
        alphanumeric, punctuation
    )
    boundary_flags = (split_before * _CUT_BEFORE + split_between * _CUT_BETWEEN).astype(
        np.uint8
    )
    for pair in (pair for token in special_tokens for pair in pairwise(token)):
        boundary_flags[pair] = 0
    return boundary_flags.ravel()
