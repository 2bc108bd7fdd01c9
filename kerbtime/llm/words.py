"""Vectorized word splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters, digits
from typing import Self

import numpy as np
import pyarrow as pa

from kerbtime.llm.arrays import (
    lengths_to_offsets,
    odd_multipliers,
    concat_ranges,
    mix64,
    find_true_runs,
)

# Byte translation tables that map every separator to a space. Words consist of lowercased ASCII
# letters, digits and any non-ASCII characters; tokens consist of any non-whitespace characters.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else 0x20
    for byte in range(256)
).lower()
TOKEN_TRANSLATION_TABLE = bytes(max(byte, 0x20) for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_PLACE_FACTOR, _CHAIN_FACTOR = odd_multipliers(2)


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a batch of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    """Concatenated translated texts; each keeps its UTF-8 length and is followed by a space."""
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WORD_TRANSLATION_TABLE
    ) -> Self:
        """Split texts into words, treating nulls as empty."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        data = b" ".join([*encoded, b" " * 8]).translate(translation_table)
        text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
        starts, stops = find_true_runs(np.frombuffer(data, np.uint8) != 0x20)
        return cls(
            data, text_starts, starts, stops, np.searchsorted(starts, text_starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return _hash_spans(self.data, self.starts, self.stops)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def phrases(self, word_starts: np.ndarray, word_stops: np.ndarray) -> list[bytes]:
        """Return each word range joined with single spaces. Ranges must be non-empty."""
        spans = zip(
            self.starts[word_starts].tolist(),
            self.stops[word_stops - 1].tolist(),
            strict=True,
        )
        return [b" ".join(self.data[start:stop].split()) for start, stop in spans]

    def shingles(self, size: int) -> list[np.ndarray]:
        """Hash each text's ``size``-word shingles; a text with fewer words is a single shingle."""
        all_ngrams = ngram_hashes(self.hashes, size)
        return [
            (
                all_ngrams[start : stop - size + 1]
                if stop - start >= size
                else ngram_hashes(self.hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in zip(
                self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True
            )
        ]


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive values, indexed by start position."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = mix64(hashes[:-step] * _CHAIN_FACTOR + hashes[step:])
        window_size += step
    return hashes


def _hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte span by mixing every 8-byte block with its position and summing."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(stops - starts, 8)])
    long_spans = np.flatnonzero(stops - starts > 8)
    n_extra_blocks = (stops[long_spans] - starts[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_idx = concat_ranges(1, n_extra_blocks)
    offsets = starts[span_idx] + 8 * block_idx
    block_hashes = mix64(
        uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(stops[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(block_hashes + block_idx.astype(np.uint64) * _PLACE_FACTOR),
    )
    return hashes
