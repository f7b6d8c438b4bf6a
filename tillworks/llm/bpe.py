"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token can never be merged, so there is always a token boundary
between them. Together with the pre-tokenizer's word boundaries, these split a text into short fragments that are
encoded independently. Fragments repeat far more often than words or lines, so each distinct fragment is encoded only
once, and a text's ids are the concatenation of its fragments' ids. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import (
    binary_array,
    code_points,
    to_byte_buffer,
    list_array,
    map_characters,
    lengths_to_offsets,
    batched_udf,
)

# Character classes and contraction suffixes used by the byte-level pre-tokenizer regex.
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_MAX_REMEMBERED = 500_000
_MAX_REMEMBERED_BYTES = 64


class BytePairTokenizer:
    """Column functions for a byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Results match that library's with truncation, padding and special token insertion disabled. The file is read on
    the driver and broadcast, so executors do not need access to it. Each row is processed in full, independently of
    other rows and columns.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        description = Path(path).read_bytes()
        _validate_byte_level_config(json.loads(description))
        broadcast_state = spark.sparkContext.broadcast((description, []))

        def get_codec() -> _Codec:
            """Return the worker's codec. A broadcast is deserialized once per worker, so its tasks share the cache."""
            config_json, codec_cache = broadcast_state.value
            if not codec_cache:
                codec_cache.append(_Codec(json.loads(config_json)))
            return codec_cache[0]

        self._encode = batched_udf(
            lambda texts: get_codec().encode(texts), "array<int>", 2 << 20
        )
        self._decode = batched_udf(
            lambda ids: get_codec().decode(ids), "string", 1 << 20
        )
        self._both = batched_udf(
            lambda texts: get_codec().round_trip(texts),
            "struct<ids:array<int>,text:string>",
            2 << 20,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array, and special tokens map to their ids."""
        return self._encode(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. Null gives empty text, and invalid UTF-8 gives U+FFFD."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded `ids` and their decoded `text`, using one Python worker instead of two."""
        return self._both(F.make_valid_utf8(text))


def _validate_byte_level_config(description: dict) -> None:
    model = description["model"]
    added_tokens = description["added_tokens"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                description["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class _Codec:
    """Executor-side BPE encoder and decoder.

    `tokens` holds the bytes of each id, followed by an empty sentinel entry. `joinable` flags the byte pairs that occur
    in some token. `merges` maps a pair of ids to its merge rank and merged id.
    """

    def __init__(self, description: dict) -> None:
        # The file stores printable Latin-1 bytes as themselves and maps the rest to characters starting at U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        vocab = description["model"]["vocab"]
        bytes_to_id = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self.byte_ids = [bytes_to_id[bytes([byte])] for byte in range(256)]
        self.specials = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        id_to_bytes = {
            token_id: token
            for tokens in (bytes_to_id, self.specials)
            for token, token_id in tokens.items()
        }
        self.tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            list(
                {
                    left << 8 | right
                    for token in bytes_to_id
                    for left, right in pairwise(token)
                }
            )
        ] = True
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        )
        self.merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.known_fragments: dict[bytes, bytes] = {}
        self.known_classes: dict[str, int] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(data, offsets)
        fragments = binary_array(data, boundaries).dictionary_encode()
        get_cached = self.known_fragments.get
        packed = [
            get_cached(fragment) or self._encode_fragment(fragment)
            for fragment in fragments.dictionary.to_numpy(False)
        ]
        ids, id_offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(fragments.indices)
        )
        return list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sentinel_id = len(self.tokens) - 1
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        data, offsets = to_byte_buffer(
            self.tokens.take(
                np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
            )
        )
        texts = binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_numpy(False)],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "text"])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all fragment boundaries in the batch."""
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[[offset for span in special_spans for offset in span]] = True

        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_boundary[is_char_start] = self._word_starts(
            code_points(raw.decode()), is_boundary[is_char_start]
        )
        is_boundary[1:-1] |= ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self.specials if token in raw), key=len, reverse=True
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(raw, start, end)
        ]

    def _word_starts(
        self, codepoints: np.ndarray, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-tokenizer word starts. Words never cross `hard_boundaries`, which has one extra entry."""
        classes = map_characters(codepoints, self._class_of, np.uint8)
        starts = hard_boundaries.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]

        # The last whitespace character before a word is split off, unless it is a plain space, which prefixes the word.
        is_space = classes == _SPACE
        is_leading_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        starts[:-2] |= is_leading_space
        starts[1:-1] &= ~(is_leading_space & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((codepoints == ord("'")) & starts[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        return starts

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        if character not in self.known_classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + character)) == 1
            )
            self.known_classes[character] = next(matches, _SPACE)
        return self.known_classes[character]

    def _encode_fragment(self, fragment: bytes) -> bytes:
        ids = (
            [self.specials[fragment]]
            if fragment in self.specials
            else self._merged(fragment)
        )
        packed = array("i", ids).tobytes()
        if len(self.known_fragments) >= _MAX_REMEMBERED:
            self.known_fragments.clear()
        if len(fragment) <= _MAX_REMEMBERED_BYTES:
            self.known_fragments[fragment] = packed
        return packed

    def _merged(self, fragment: bytes) -> list[int]:
        """Apply BPE merges in rank order, leftmost first. The heap keeps this near linear in the fragment length."""
        get_merge = self.merges.get
        # Each symbol is stored at the index of its first byte. None marks merged bytes and the sentinels at both ends.
        ids = [None, *map(self.byte_ids.__getitem__, fragment), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is not merge:
                continue
            ids[pos], ids[right] = merge[1], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if merge := get_merge((ids[left], ids[next_pos[left]])):
                    heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id is not None]
