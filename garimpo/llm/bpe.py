"""Encode and decode text columns with a byte-level BPE vocabulary.

Token ids are computed by ``MergeTable`` with dynamic programming over prefixes, once per distinct word in each task.
Normalisation and pre-tokenization use the tokenizer's own components, because they depend on its Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from garimpo.llm.merge_table import MergeTable
from garimpo.llm.texts import slice_by_size, iter_text_blocks, sanitize_text
from garimpo.llm.tokenizing import (
    TokenIdCache,
    load_tokenizer,
    validate_word_boundaries,
    split_into_segments,
    tokens_to_bytes,
)

# Each added token maps to a single-character placeholder, starting at this private-use code point.
_FIRST_RESERVED_CODE_POINT = 0xE000
_MAX_IDS_PER_SLICE = 2**18


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    num_byte_tokens = sum(
        token[1:] in ("", model.get("end_of_word_suffix")) for token in model["vocab"]
    )
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "a byte-level pre-tokenizer": pre_tokenizer.get(
            "pretokenizers", [pre_tokenizer]
        )[-1].get("type")
        == "ByteLevel",
        "a token for every byte": num_byte_tokens
        == (512 if model.get("end_of_word_suffix") else 256),
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level decoder or none": (spec["decoder"] or {}).get("type")
        in (None, "ByteLevel"),
        "literal added tokens": not any(
            token["single_word"] or token["normalized"] and spec["normalizer"]
            for token in spec["added_tokens"]
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {' and '.join(missing)}.")


def _iter_id_slices(batches: Iterator[pa.ListArray]) -> Iterator[pa.ListArray]:
    """Split batches of id lists into small slices, since decoded tokens need several times the memory of their ids."""
    return (
        id_slice
        for ids in batches
        for id_slice in slice_by_size(ids, ids.offsets.to_numpy(), _MAX_IDS_PER_SLICE)
    )


class BytePairCodec:
    """Column functions that encode and decode exactly as the ``tokenizers`` library does with a JSON definition.

    Rows are processed independently, so document ids, duplicates, other columns and empty input need no handling.

    Raises:
        ValueError: If the definition is not a plain byte-level BPE, with or without an end-of-word suffix.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        _validate_tokenizer_spec(spec)
        validate_word_boundaries(tokenizer)
        added_tokens = {
            chr(_FIRST_RESERVED_CODE_POINT + index): token
            for index, token in enumerate(spec["added_tokens"])
        }
        self._table = MergeTable(
            spec["model"],
            {placeholder: token["id"] for placeholder, token in added_tokens.items()},
        )
        self._added_words = {
            token["content"]: placeholder for placeholder, token in added_tokens.items()
        }
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        self._spellings = pa.array(
            tokens_to_bytes(tokens) if spec["decoder"] else tokens, pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, list[int]]:
        """Pre-tokenize texts. Return the byte-level words and each text's start offset, followed by the word count."""
        placeholders = self._added_words
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        normalize = self._normalizer.normalize_str if self._normalizer else str
        added_token_pattern = "|".join(
            map(re.escape, sorted(placeholders, key=len, reverse=True))
        )
        split_on_added_tokens = re.compile(f"({added_token_pattern or '(?!)'})").split
        words, offsets = [], [0]
        for text in texts:
            for part in split_on_added_tokens(text):
                words += (
                    [placeholders[part]]
                    if part in placeholders
                    else [word for word, _ in pre_tokenize(normalize(part))]
                )
            offsets.append(len(words))
        return pa.array(words, pa.large_string()), offsets

    def _encoded_blocks(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        word_cache = TokenIdCache(self._table.encode)
        segment_cache = TokenIdCache(
            lambda segments: word_cache.joined_ids(*self._words(segments))
        )
        for block in iter_text_blocks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield segment_cache.joined_ids(*split_into_segments(block["text"]))

    def _decoded(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of in-vocabulary token ids to bytes."""
        offsets = ids.offsets.to_numpy()
        token_bytes = self._spellings.take(ids.values[offsets[0] : offsets[-1]])
        token_lists = pa.ListArray.from_arrays(
            offsets - offsets[0], token_bytes, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, self._separator)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, without truncating or adding special tokens. Null or empty text gives no ids."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded_blocks(batches)

        return F.arrow_udf(encode_batches, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens. Null input gives null; null and unknown ids are skipped.

        If the tokenizer has no decoder, tokens are joined with spaces. Invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decoded, _iter_id_slices(batches))

        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self._spellings) - 1)
        )
        return F.make_valid_utf8(
            F.arrow_udf(decode_batches, "binary")(valid_ids).cast("string")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of token ``ids`` and ``decoded`` UTF-8 bytes."""

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _iter_id_slices(self._encoded_blocks(batches)):
                yield pa.StructArray.from_arrays(
                    [ids, self._decoded(ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(
            round_trip_batches, "struct<ids: array<int>, decoded: binary>"
        )(sanitize_text(text))
