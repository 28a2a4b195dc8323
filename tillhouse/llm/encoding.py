"""Encode texts to token ids with the ``tokenizers`` library, caching ids per word when that gives identical results.

A byte-level tokenizer always ends a token where whitespace follows a non-whitespace character or punctuation follows
a letter. The *words* between these boundaries can be encoded independently, and most of them are cache hits.
"""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_REMEMBERED_BYTES = 24 << 20
_SLOT_BITS = 22
_WORDS_PER_PIECE, _PIECES_AT_ONCE = 64, 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's tokens concatenate to exactly that word."""
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    model = config["model"]
    return (
        byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        and config["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(whitespace)
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask_table(characters: str | set[str]) -> bytes:
    """Build a translation table that maps the given ASCII characters to 1 and all other bytes to 0."""
    return bytes(chr(byte) in characters for byte in range(256))


def _slice_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``bounds`` as an Arrow binary array."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def _concat_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of ``words``, which must be a newly built (unsliced) array."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(words) + 1)
    return data[: bounds[-1]].to_pybytes(), bounds


def _slots(words: pa.Array) -> np.ndarray:
    """Compute each word's hash table slot from its length and its first and last eight bytes."""
    text, bounds = _concat_words(words)
    windows = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=1)
    starts, lengths = bounds[:-1], np.diff(bounds)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = lengths.astype(np.uint64)
    for multiplier, offsets in zip(
        _HASH_MULTIPLIERS, (starts, np.maximum(starts, bounds[1:] - 8))
    ):
        hashes = (
            hashes ^ (hashes >> 29) ^ (windows[offsets] << excess_bits >> excess_bits)
        ) * multiplier
    return (hashes >> (64 - _SLOT_BITS)).astype(np.int64)


class Encoder:
    """Encodes texts in full using a tokenizer's JSON, appending ``end_id`` to each and no other special tokens."""

    def __init__(self, tokenizer_json: str, end_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        token_lengths |= {
            token_id: len(content.encode())
            for token_id, content in added_tokens.items()
        }
        self._definition = tokenizer_json
        self._by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        self._end = np.array([end_id], np.min_scalar_type(max(end_id, *token_lengths)))
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        delimiters = set(punctuation).difference(*added_tokens.values())
        self._classes = [
            _build_byte_mask_table(characters)
            for characters in (whitespace, ascii_letters, delimiters)
        ]
        self._forget()

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([b""], pa.large_binary())

    @cached_property
    def _places(self) -> np.ndarray:
        """Hash table mapping each slot to the cache index of its latest word. Unused slots point to the empty word."""
        return np.zeros(1 << _SLOT_BITS, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask(self, chunks: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._end.dtype)

    def _word_bounds(self, text: bytes, text_bounds: np.ndarray) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        is_space, is_letter, is_punctuation = (
            np.frombuffer(text.translate(table), bool) for table in self._classes
        )
        # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Skipping a boundary is always safe.
        ends_non_space = (data > 0x20) & (data < 0x7F)
        ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        ends_non_space[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (ends_non_space[:-1] & is_space[1:]) | (
            is_letter[:-1] & is_punctuation[1:]
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache words. To reduce per-chunk overhead, words that meet at a word boundary share a chunk."""
        text, bounds = _concat_words(words)
        is_split = ~np.isin(bounds, self._word_bounds(text, bounds[:0]), kind="table")
        is_split[::_WORDS_PER_PIECE] = True
        chunks = [
            text[start:end].decode()
            for start, end in pairwise(bounds[is_split].tolist())
        ]
        batch_starts = range(0, len(chunks), _PIECES_AT_ONCE)
        ids = np.concatenate(
            [
                self._ask(chunks[start : start + _PIECES_AT_ONCE])
                for start in batch_starts
            ]
        )
        word_ids = _slice_buffer(
            ids, np.searchsorted(self._token_bytes[ids].cumsum(), bounds, "right")
        )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays([self._word_ids, word_ids])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, calling the tokenizer only on cache misses.

        Each word is compared with the cached word for its slot, so hash collisions affect speed but not correctness.
        """
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
            self._places.fill(0)
        dict_encoded = words.dictionary_encode()
        slots = _slots(dict_encoded.dictionary)
        cache_idx = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_idx), dict_encoded.dictionary).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._learn(dict_encoded.dictionary.take(misses))
            self._places[slots[misses]] = cache_idx[misses]
        return self._word_ids.take(cache_idx).take(dict_encoded.indices)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, which must be valid UTF-8. Pass a few MB per call for best throughput."""
        if not self._by_word:
            return [np.append(self._ask([text.decode()]), self._end) for text in texts]
        joined = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        word_bounds = self._word_bounds(joined, text_bounds)
        _, offsets, ids = self._ids_of(
            _slice_buffer(np.frombuffer(joined, np.uint8), word_bounds)
        ).buffers()
        id_bounds = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(word_bounds, text_bounds)]
            // self._end.itemsize
        )
        all_ids = np.frombuffer(ids, self._end.dtype, id_bounds[-1])
        return [
            np.append(text_ids, self._end)
            for text_ids in np.split(all_ids, id_bounds[1:-1])
        ]
