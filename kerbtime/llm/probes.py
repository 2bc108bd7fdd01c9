"""Select probes: a few rare shingles per run, used to look up candidate sources.

Any source that would cause more words to be removed must contain at least one probe.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbtime.llm.arrays import lengths_to_offsets


def max_probe_distance(width: int, min_matches: int) -> int:
    """Return the maximum distance, in shingles, that a probe can lie outside its run."""
    return 2 * (width - min_matches) + 1


def prefilter_runs(
    frequencies: np.ndarray,
    keep_mask: np.ndarray,
    runs: np.ndarray,
    width: int,
    min_matches: int,
) -> np.ndarray:
    """Cheaply filter the runs, dropping only those for which ``choose_probes`` finds no probe."""
    cum_matches = lengths_to_offsets(frequencies > 0)
    shingle_overlap = len(keep_mask) - len(frequencies)
    runs = runs[cum_matches[runs + width] - cum_matches[runs] >= min_matches]
    word_idx = np.concatenate([[-1], np.flatnonzero(keep_mask), [len(keep_mask)]])
    prefix_stop = np.minimum(
        word_idx[word_idx.searchsorted(runs + width + shingle_overlap) - 1] + 1,
        runs + width,
    )
    suffix_start = np.maximum(
        word_idx[word_idx.searchsorted(runs)] - shingle_overlap, runs
    )
    return runs[
        (cum_matches[prefix_stop] > cum_matches[runs])
        & (cum_matches[runs + width] > cum_matches[suffix_start])
    ]


def choose_probes(
    frequencies: np.ndarray,
    keep_mask: np.ndarray,
    runs: np.ndarray,
    width: int,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe positions for the given runs and each run's highest probe frequency.

    ``frequencies`` counts the pieces containing each shingle, or is zero if no source has it.
    ``keep_mask`` flags the words not yet removed. Each run uses whichever of these shingle sets has
    the lowest total frequency; none of them misses a removable word:

    - its rarest shingles, one more than the number of mismatches allowed;
    - the prefix up to its last remaining word, or the suffix from its first, since a passage must
      cover a remaining word;
    - the shingles on both sides of a span that is just too short to be a passage.
    """
    max_mismatches = width - min_matches
    shingle_overlap = len(keep_mask) - len(frequencies)
    margin = max_probe_distance(width, min_matches)
    offsets = np.arange(-margin, width + margin)
    counts = sliding_window_view(np.pad(frequencies, margin), len(offsets))[runs]
    in_run = (offsets >= 0) & (offsets < width)

    rarest = np.zeros(counts.shape, bool)
    order = np.argsort(counts[:, in_run], axis=1, kind="stable")
    np.put_along_axis(rarest, margin + order[:, : max_mismatches + 1], True, axis=1)

    word_masks = sliding_window_view(keep_mask, width + shingle_overlap)[runs]
    eligible = in_run & word_masks.any(axis=1, keepdims=True)
    prefix = eligible & (
        offsets
        < width + shingle_overlap - word_masks[:, ::-1].argmax(axis=1, keepdims=True)
    )
    suffix = eligible & (
        offsets + shingle_overlap >= word_masks.argmax(axis=1, keepdims=True)
    )

    shifted = offsets - np.arange(-max_mismatches, max_mismatches + 2)[:, None]
    distance = np.maximum(-shifted, shifted - (width - 2))
    flanks = (distance > 0) & (distance <= max_mismatches + 1)

    candidates = (
        np.stack([rarest, prefix, suffix, flanks[(counts @ flanks.T).argmin(axis=1)]])
        * counts
    )
    selected = candidates[candidates.sum(axis=2).argmin(axis=0), np.arange(len(runs))]
    run_idx, offset_idx = np.nonzero(selected)
    return np.unique(runs[run_idx] + offsets[offset_idx]), selected.max(axis=1)
