"""Tokenise text in batches by splitting it at word boundaries and encoding each distinct segment only once."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from garimpo.errors import MissingInputError
from garimpo.llm.texts import byte_view, is_whitespace

# Approximate number of strings whose token ids are cached per task.
MAX_CACHED_STRINGS = 1_000_000

_STRINGS_PER_BATCH = 2**16
_ID_LIST_TYPE = pa.list_(pa.int32())
# The regex that a byte-level pre-tokenizer uses to split text.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Below this code point, all recent Unicode versions classify letters, numbers and whitespace identically.
_FIRST_UNSTABLE_CHAR = "ࠀ"
# Lookup table of ASCII letters and digits, and of UTF-8 lead bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.array(
    [
        bytes([byte]).isalnum() or byte > 0xC2 and not 0xE1 <= byte <= 0xE3
        for byte in range(256)
    ]
)
_PROBE_TEXT = "It's  a test.\nOf 1234\n\ncuts,\r\nÉcole \t x  y - (z) 中文 end \n"


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokens_to_bytes(tokens: Iterable[str]) -> list[bytes]:
    """Decode byte-level vocabulary tokens to raw bytes. Tokens outside that alphabet are encoded as UTF-8."""
    # Visible Latin-1 characters map to their own byte; the remaining bytes are assigned code points from U+0100 up.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    char_to_byte = {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text before every whitespace character that precedes one of its words.

    Returns the segments and their offsets: the index of each text's first segment, followed by the segment count.
    """
    data, text_offsets = byte_view(texts)
    space_positions = np.flatnonzero(is_whitespace(data[:-1]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[
        space_positions[
            _IS_WORD_START_BYTE[data[space_positions + 1]]
            & ~is_boundary[space_positions + 1]
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


def validate_word_boundaries(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if the tokenizer's tokens can span the segment boundary before a word."""
    probes = [_PROBE_TEXT, *split_into_segments(pa.array([_PROBE_TEXT]))[0].to_pylist()]
    full_text_ids, *segment_ids = (
        tokenizer.encode(probe, add_special_tokens=False).ids for probe in probes
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_whitespace = any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    )
    if spans_whitespace or full_text_ids != list(chain(*segment_ids)):
        raise ValueError(
            "This tokenizer does not split text at the blank before each word."
        )


class TokenIdCache:
    """Caches token ids by string, so that the batch encoder is only called on cache misses."""

    def __init__(self, encode_batch: Callable[[Sequence[str]], pa.ListArray]):
        self._encode_all = encode_batch
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def _ids_of(self, distinct_strings: pa.Array) -> pa.ListArray:
        indices = np.full(len(distinct_strings) + 1, -1)
        indices[pc.index_in(self._known, distinct_strings).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        indices = indices[:-1]
        misses = distinct_strings.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[start : start + _STRINGS_PER_BATCH]
            for start in range(0, len(misses), _STRINGS_PER_BATCH)
        )
        new_ids = (
            self._encode_all(batch.to_numpy(zero_copy_only=False)) for batch in batches
        )
        all_ids = pa.concat_arrays([self._known_ids, *new_ids])
        # Frequent strings tend to appear early, so keep the oldest entries when the cache is full.
        self._known = pa.concat_arrays([self._known, misses])[:MAX_CACHED_STRINGS]
        self._known_ids = all_ids[:MAX_CACHED_STRINGS]
        return all_ids.take(indices)

    def joined_ids(self, strings: pa.Array, offsets: Sequence[int]) -> pa.ListArray:
        """Return the concatenated token ids of each group of consecutive strings.

        ``offsets`` holds the start index of each group, followed by the total number of strings.
        """
        dict_encoded = strings.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def get_mergeable_ranks(definition: str) -> dict[bytes, int] | None:
    """Return the vocabulary as ``tiktoken`` ranks, or None if identical token ids cannot be guaranteed.

    They are guaranteed for a plain byte-level BPE whose ids follow merge order and whose tokens encode to themselves.
    """
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        spec["normalizer"]
        or not is_plain_byte_level
        or model["type"] != "BPE"
        or model.get("ignore_merges")
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    alphabet = [token for token in model["vocab"] if len(token) == 1]
    tokens = alphabet + merged_tokens
    tokenize = load_tokenizer(definition).model.tokenize
    ids = [model["vocab"][token] for token in tokens]
    if (
        len(alphabet) != 256
        or ids[256:] != sorted(set(ids[256:]))
        or any(len(tokenize(token)) != 1 for token in merged_tokens)
    ):
        return None
    return dict(zip(tokens_to_bytes(tokens), ids))


def create_segment_cache(
    definition: str, ranks: dict[bytes, int] | None
) -> TokenIdCache:
    """Create a cache that encodes ``split_into_segments`` output to the same ids as the ``tokenizers`` library.

    Encoding is five times faster when ``ranks`` from ``get_mergeable_ranks`` are provided.
    """
    tokenizer = load_tokenizer(definition)
    added_token_starts = {
        token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
    }
    fast_encoder = ranks and tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def encode(segment: str) -> Sequence[int]:
        if (
            fast_encoder
            and (segment.isascii() or max(segment) < _FIRST_UNSTABLE_CHAR)
            and added_token_starts.isdisjoint(segment)
        ):
            return fast_encoder.encode_ordinary(segment)
        return tokenizer.encode(segment, add_special_tokens=False).ids

    return TokenIdCache(
        lambda batch: pa.array(map(encode, batch), _ID_LIST_TYPE, size=len(batch))
    )
