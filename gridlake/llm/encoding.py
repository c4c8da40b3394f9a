"""Encode texts to token ids, with a cache to avoid re-tokenizing repeated words.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split at
positions guaranteed to be such boundaries, and the token ids of each piece are cached. The result
is identical to encoding each text whole, which is the fallback for other tokenizer types.
"""

import json
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PUNCTUATION = '!"#$%&()*,-./:;?'
_MAX_CACHE_BYTES = 48 * 2**20
_ENCODE_BATCH_SIZE = 1_000


class TextEncoder:
    """Caching encoder built from a tokenizer's JSON `definition`. Adds no special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuttable = _supports_presplitting(json.loads(definition))
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids. Invalid UTF-8 is treated as the replacement character."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuttable:
            is_boundary[:-1] = _find_word_boundaries(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        _, offsets, ids = self._ids_of(pieces).buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(boundaries))[
                np.searchsorted(boundaries, text_offsets[1:])
            ]
            // 4
        )
        return np.split(np.frombuffer(ids or b"", "<u4"), ends)[:-1]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, packed as little-endian 32-bit integers."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._pieces, self._ids = self._pieces[:0], self._ids[:0]
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        # Look up cached pieces in the batch's few distinct pieces to keep the hash table small.
        batch_indices = pc.index_in(self._pieces, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )

        uncached = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))
        batch_starts = range(0, len(uncached), _ENCODE_BATCH_SIZE)
        new_ids = [
            self._tokenize(uncached[i : i + _ENCODE_BATCH_SIZE]) for i in batch_starts
        ]
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        packed = [struct.pack(f"<{len(result)}I", *result.ids) for result in results]
        return pa.array(packed, pa.large_binary())


def _supports_presplitting(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the standard byte-level pattern."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f" \n{_PUNCTUATION}")
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pattern is guaranteed to start a new word.

    Boundaries occur at a space or line feed after a visible character, at a visible character after
    such a line feed, and at punctuation after an ASCII letter. Only one- and two-byte characters
    are recognised as visible; the text is not split next to other characters.
    """

    def byte_mask(values: bytes | range) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in values for byte in range(256))), bool
        )

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.concatenate([np.zeros(offset, bool), mask])[: len(mask)]

    is_printable = byte_mask(range(0x21, 0x7F))
    is_two_byte_lead = byte_mask(range(0xC3, 0xE0))
    is_space_boundary = byte_mask(b" \n") & (
        lag(is_printable) | lag(is_two_byte_lead, 2)
    )
    is_line_start = lag(is_space_boundary & byte_mask(b"\n")) & (
        is_printable | is_two_byte_lead
    )
    is_letter = byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
    return (
        is_space_boundary
        | is_line_start
        | byte_mask(_PUNCTUATION.encode()) & lag(is_letter)
    )
