"""Order MinHash sketches of texts, and bounds that prune most candidate pairs before alignment.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
Bioinformatics 2019. Every shingle is labelled with its occurrence number. For each hash function,
the few shingles with the smallest hashes are sampled and kept in text order, so two texts collide
only if they have the same shingles with the same multiplicity and in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbtime.llm.arrays import odd_multipliers, mix64
from kerbtime.llm.words import WordBatch

RANK_BATCH_SIZE = 1 << 18
PARITY_BITS_PER_SHINGLE = 4
MAX_PARITY_BITS = 1 << 16
PARITY_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for near-duplicate detection.

    Texts with similarity ``s`` collide in a band with a probability of about
    ``s ** (sampled * hashes_per_band)``. By default 1 in 15,000 pairs at 0.8 shares no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 3
    hashes_per_band: int = 2
    bands: int = 32

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order, ignoring case and ASCII punctuation."""
        return WordBatch.of(pc.utf8_lower(texts)).shingles(self.shingle_words)

    def band_keys(self, shingles: list[np.ndarray]) -> list[np.ndarray]:
        """Return one LSH key per band for each text, or no keys for a text with no words."""
        multipliers = odd_multipliers(self.bands * self.hashes_per_band).astype(
            np.uint32
        )
        weights = odd_multipliers(len(multipliers) * self.sampled).reshape(
            self.bands, -1
        )

        def compute_keys(doc_shingles: np.ndarray) -> np.ndarray:
            labelled = label_occurrences(doc_shingles)
            samples = labelled[_min_hash_positions(labelled, multipliers, self.sampled)]
            return (samples.reshape(weights.shape) * weights).sum(axis=1)

        return [
            (compute_keys(doc_shingles) if len(doc_shingles) else doc_shingles).view(
                np.int64
            )
            for doc_shingles in shingles
        ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles unique by rehashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.uint64)
    occurrence_idx[np.argsort(shingles, stable=True)] = np.arange(
        len(sorted_shingles)
    ) - sorted_shingles.searchsorted(sorted_shingles)
    return np.where(
        occurrence_idx > 0, mix64(shingles + mix64(occurrence_idx)), shingles
    )


def parity_bitmap(labelled_shingles: np.ndarray) -> bytes:
    """Build a bitmap in which a bit is set if an odd number of labelled shingles hash to it.

    The Hamming distance between two bitmaps is a lower bound on the symmetric difference of their
    shingle sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Sizes are powers of two, so a
    larger bitmap can be XOR-folded to the size of a smaller one.
    """
    target_bits = min(
        max(PARITY_BITS_PER_SHINGLE * len(labelled_shingles), 64), MAX_PARITY_BITS
    )
    n_bits = 1 << (target_bits - 1).bit_length()
    counts = np.bincount(
        (labelled_shingles >> 32).astype(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def difference_lower_bounds(
    bitmaps: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the size of the shingle symmetric difference for each bitmap pair."""
    sizes = np.array([len(bitmap) for bitmap in bitmaps])
    common_sizes = np.minimum(sizes[left], sizes[right])
    differences = np.zeros(len(left), np.int64)
    for size in np.unique(common_sizes).tolist():
        pair_indices = np.flatnonzero(common_sizes == size)
        is_used = np.zeros(len(bitmaps), bool)
        is_used[left[pair_indices]] = is_used[right[pair_indices]] = True
        folded = np.array(
            [_xor_fold_bitmap(bitmaps[i], size) for i in np.flatnonzero(is_used)]
        )
        folded_idx = np.cumsum(is_used) - 1
        for chunk in np.array_split(
            pair_indices, 1 + len(pair_indices) * size // PARITY_BATCH_BYTES
        ):
            differing_bits = (
                folded[folded_idx[left[chunk]]] ^ folded[folded_idx[right[chunk]]]
            )
            differences[chunk] = np.bitwise_count(differing_bits).sum(axis=1)
    return differences


def _xor_fold_bitmap(bitmap: bytes, n_bytes: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8)
    )


def _min_hash_positions(
    labelled_shingles: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the sorted positions of the ``count`` lowest-hashing shingles per hash function."""
    values = labelled_shingles.astype(np.uint32)
    positions = np.empty((len(multipliers), count), np.int64)
    step = max(RANK_BATCH_SIZE // len(values), 1)
    for start in range(0, len(multipliers), step):
        hashes = multipliers[start : start + step, None] * values
        for i in range(count):
            positions[start : start + step, i] = min_positions = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), min_positions] = 2**32 - 1
    return np.sort(positions, axis=1)
