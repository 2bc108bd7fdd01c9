"""Compact windows: a compact representation of the min-hashes of all long subsequences of a text.

See Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation", SIGMOD 2023. In the Cartesian tree of a text's token hashes, every node is
the minimum of a range. All subsequences within that range that contain the node share its
min-hash. Only nodes whose range is at least the minimum subsequence length are needed, which gives
about two nodes per span of that length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbtime.llm.alignment import matches_in_band
from kerbtime.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

# A key's low bits encode the token position, permuted so that equal tokens give a balanced tree.
MAX_TOKENS = 1 << 16
_HASH_MULTIPLIER = 40503
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, MAX_TOKENS)
WINDOW_BATCH_SIZE = 128


def compact_windows(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the Cartesian tree nodes spanning at least ``width`` tokens, breadth first.

    ``hashes`` holds concatenated sequences, each of which must have ``width`` to ``MAX_TOKENS``
    tokens. Returns each node's position and the ``[start, stop)`` range of start positions of the
    ``width``-token subsequences that have that node as their minimum.
    """
    permuted_positions = (concat_ranges(0, lengths) * _HASH_MULTIPLIER).view(
        np.uint64
    ) & (MAX_TOKENS - 1)
    keys = np.append(
        hashes & ~np.uint64(MAX_TOKENS - 1) | permuted_positions, np.uint64(0)
    )
    offsets = lengths_to_offsets(lengths)
    # Reverse the range order so that reduceat does not scan the gaps between ranges.
    level = np.column_stack([offsets[:-1], offsets[1:], offsets[:-1]])[::-1]
    nodes = [np.zeros((3, 0), np.int64)]
    while len(level):
        left, right, sequence_start = level.T
        min_keys = np.minimum.reduceat(keys, level[:, :2].ravel())[::2]
        root = sequence_start + (
            min_keys * _HASH_MULTIPLIER_INVERSE & (MAX_TOKENS - 1)
        ).view(np.int64)
        start_range = (
            np.maximum(left, root - width + 1),
            np.minimum(root, right - width) + 1,
        )
        nodes.append(np.array([root, *start_range]))
        children = np.column_stack(
            [root + 1, right, sequence_start, left, root, sequence_start]
        ).reshape(-1, 3)
        level = children[children[:, 1] - children[:, 0] >= width]
    return tuple(np.hstack(nodes))


def fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Return whether each value is in ``test_values``; much faster than ``isin`` on short arrays."""
    sorted_values = np.sort(test_values)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def flag_dense_windows(mask: np.ndarray, width: int, min_matches: int) -> np.ndarray:
    """Flag each start position whose window contains at least ``min_matches`` true values."""
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[:-width] >= min_matches


def find_similar_spans(
    tokens: np.ndarray,
    source: np.ndarray,
    is_exact_match: np.ndarray,
    width: int,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of spans of at least ``width`` tokens that match ``source``.

    A span is a union of matching windows of ``tokens``. A window matches if ``is_exact_match`` is
    set at its start position, or if ``min_matches`` of its tokens occur in the source at the same
    offset, within a tolerance of ``width - min_matches``. Each window is trimmed to run from its
    first matched token to its last.
    """
    if is_exact_match.all():
        return np.array([0]), np.array([len(tokens)])
    in_source = fast_isin(tokens, source)
    exact_starts = np.flatnonzero(is_exact_match)
    covered = _spans_to_mask(exact_starts, exact_starts + width, len(tokens))
    candidate_starts = np.flatnonzero(
        flag_dense_windows(in_source, width, min_matches) & ~is_exact_match
    )
    if len(
        candidate_starts := _filter_uncovered_windows(
            candidate_starts, in_source, covered, width
        )
    ):
        _mark_similar_windows(
            covered, tokens, source, candidate_starts, width, min_matches
        )
    starts, stops = find_true_runs(covered)
    return starts[stops - starts >= width], stops[stops - starts >= width]


def _spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.subtract(
        *(np.bincount(endpoints, minlength=size + 1) for endpoints in (starts, stops))
    )
    return deltas.cumsum()[:-1] > 0


def _filter_uncovered_windows(
    window_starts: np.ndarray, in_source: np.ndarray, covered: np.ndarray, width: int
) -> np.ndarray:
    """Keep the windows that are not fully covered between their first and last shared token."""
    positions = np.flatnonzero(in_source)
    uncovered_counts = lengths_to_offsets(~covered)
    start_idx = positions.searchsorted(window_starts)
    stop_idx = positions.searchsorted(window_starts + width)
    return window_starts[
        uncovered_counts[positions[stop_idx - 1] + 1]
        > uncovered_counts[positions[start_idx]]
    ]


def _mark_similar_windows(
    covered: np.ndarray,
    tokens: np.ndarray,
    source: np.ndarray,
    window_starts: np.ndarray,
    width: int,
    min_matches: int,
) -> None:
    vocab, first_positions, token_counts = np.unique(
        source, return_index=True, return_counts=True
    )
    vocab_idx = np.minimum(vocab.searchsorted(tokens), len(vocab) - 1)
    in_source = vocab[vocab_idx] == tokens

    offsets = np.where(
        in_source, first_positions[vocab_idx] - np.arange(len(tokens)), 2 * MAX_TOKENS
    )
    offsets = sliding_window_view(offsets.astype(np.int32), width)[window_starts]
    median_offsets = np.partition(offsets, width // 2, axis=1)[:, [width // 2]]
    matched = np.abs(offsets - median_offsets) <= width - min_matches
    is_similar = matched.sum(axis=1) >= min_matches
    similar_starts = window_starts[is_similar]
    matched = matched[is_similar]
    stops = similar_starts + width - matched[:, ::-1].argmax(axis=1)
    covered |= _spans_to_mask(
        similar_starts + matched.argmax(axis=1), stops, len(tokens)
    )

    # If a token occurs more than once in the source, its first position may give the wrong offset.
    is_ambiguous = flag_dense_windows(
        in_source & (token_counts[vocab_idx] > 1), width, 1
    )
    retry_starts = _filter_uncovered_windows(
        window_starts[is_ambiguous[window_starts]], in_source, covered, width
    )
    for batch_id in set((retry_starts // WINDOW_BATCH_SIZE).tolist()):
        batch_starts = retry_starts[retry_starts // WINDOW_BATCH_SIZE == batch_id]
        _mark_matches_at_any_offset(
            covered, tokens, source, batch_starts, width, min_matches
        )


def _mark_matches_at_any_offset(
    covered: np.ndarray,
    tokens: np.ndarray,
    source: np.ndarray,
    window_starts: np.ndarray,
    width: int,
    min_matches: int,
) -> None:
    """Update ``covered`` in place for each window in a batch that matches the source at any offset.

    Candidate offsets are verified by alignment so that no source token is matched more than once.
    Alignment is skipped if a window would add no coverage, or if the whole source has too few
    occurrences of its tokens to reach ``min_matches``.
    """
    tolerance = width - min_matches
    batch_start = window_starts[0]
    batch_tokens = tokens[batch_start : window_starts[-1] + width]
    covered = covered[batch_start : window_starts[-1] + width]
    shared_positions = np.flatnonzero(fast_isin(source, batch_tokens))
    vocab, vocab_idx = np.unique(batch_tokens, return_inverse=True)
    source_counts = np.bincount(
        vocab.searchsorted(source[shared_positions]), minlength=len(vocab)
    )
    window_counts = _window_sums(
        vocab_idx == np.arange(len(vocab))[:, None], window_starts - batch_start, width
    )
    window_starts = (
        window_starts[
            np.minimum(window_counts, source_counts[:, None]).sum(axis=0) >= min_matches
        ]
        - batch_start
    )
    if not len(window_starts):
        return

    token_idx, shared_idx = np.nonzero(
        batch_tokens[:, None] == source[shared_positions]
    )
    offset_bins = shared_positions[shared_idx] - token_idx + len(batch_tokens)
    bin_has_match = np.bincount(offset_bins) > 0
    offsets = np.flatnonzero(bin_has_match) - len(batch_tokens)
    hits = np.zeros((len(offsets) + 1, len(batch_tokens)), np.int32)
    hits[bin_has_match.cumsum()[offset_bins], token_idx] = 1
    hits = hits.cumsum(axis=0, dtype=np.int32)
    low, high = offsets.searchsorted([offsets - tolerance, offsets + tolerance + 1])
    matched = hits[high] > hits[low]
    match_counts = _window_sums(matched, window_starts, width)
    candidate_windows = np.flatnonzero(match_counts.max(axis=0) >= min_matches).tolist()
    # Check widely spaced windows first, since they may cover all the windows between them.
    for window_idx in dict.fromkeys(
        candidate_windows[::min_matches] + candidate_windows[::-1]
    ):
        start = window_starts[window_idx]
        if covered[start : start + width].all():
            continue
        offset_indices = np.flatnonzero(match_counts[:, window_idx] >= min_matches)
        window_matches = matched[offset_indices, start : start + width]
        candidate_positions = start + np.flatnonzero(window_matches.any(axis=0))
        if covered[candidate_positions[0] : candidate_positions[-1] + 1].all():
            continue
        window = batch_tokens[start : start + width].tolist()
        for candidate_idx in np.argsort(
            -match_counts[offset_indices, window_idx], kind="stable"
        ):
            source_start = start + offsets[offset_indices[candidate_idx]]
            source_span = source[
                max(source_start - tolerance, 0) : source_start + width + tolerance
            ].tolist()
            if (
                matches_in_band(window, source_span, width, len(source_span))
                >= min_matches
            ):
                matched_positions = start + np.flatnonzero(
                    window_matches[candidate_idx]
                )
                covered[matched_positions[0] : matched_positions[-1] + 1] = True
                break


def _window_sums(mask: np.ndarray, window_starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros((len(mask), mask.shape[1] + 1), np.int32)
    mask.cumsum(axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
    return prefix_sums[:, window_starts + width] - prefix_sums[:, window_starts]
