"""Banded alignment of two sequences using only insertions and deletions."""

import math
from collections.abc import Hashable, Sequence

STRIPE_ROWS = 256
MIN_BAND_WIDTH = 32


def min_required_matches(total_length, threshold: float):
    """Return the unrounded match count needed to reach ``threshold`` for this combined length."""
    return total_length * threshold / (1 + threshold) - 1e-9


def meets_alignment_threshold(
    a: Sequence[Hashable], b: Sequence[Hashable], threshold: float
) -> bool:
    """Return whether matches make up at least ``threshold`` of the optimal alignment's columns.

    A qualifying alignment has few gaps, so it stays near the diagonal. The band starts narrow and
    widens until one is found or the band covers every alignment that could meet the threshold.
    """
    min_matches = math.ceil(min_required_matches(len(a) + len(b), threshold))
    behind = len(a) - min_matches
    ahead = len(b) - min_matches
    if min(behind, ahead) < 0:
        return False
    band_width = MIN_BAND_WIDTH + abs(len(a) - len(b))
    while (
        matches_in_band(a, b, min(band_width, behind), min(band_width, ahead))
        < min_matches
    ):
        if band_width >= max(behind, ahead):
            return False
        band_width *= 8
    return True


def matches_in_band(
    a: Sequence[Hashable], b: Sequence[Hashable], behind: int, ahead: int
) -> int:
    """Return the length of the longest common subsequence (LCS), searching a diagonal band.

    The result is exact if the LCS matches each ``a[i]`` within ``b[i - behind:i + ahead]``.

    Uses the bit-parallel algorithm of Allison and Dix (1986): each DP row is an integer with a bit
    set wherever the LCS length increases. The band advances one stripe of rows at a time, and
    matches in columns that leave the band are final.
    """
    finalized_matches = row_bits = band_start = 0
    for stripe_start in range(0, len(a), STRIPE_ROWS):
        stripe = a[stripe_start : stripe_start + STRIPE_ROWS]
        shift = max(stripe_start - behind, 0) - band_start
        finalized_matches += (row_bits & ((1 << shift) - 1)).bit_count()
        row_bits = row_bits >> shift
        band_start = band_start + shift
        match_masks = dict.fromkeys(stripe, 0)
        for position, symbol in enumerate(
            b[band_start : stripe_start + len(stripe) + ahead]
        ):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << position
        for symbol in stripe:
            candidate_bits = row_bits | match_masks[symbol]
            row_bits = candidate_bits & (
                (candidate_bits - (row_bits << 1 | 1)) ^ candidate_bits
            )
    return finalized_matches + row_bits.bit_count()
