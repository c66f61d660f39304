"""Banded alignment of two sequences."""

from collections.abc import Hashable, Sequence


def count_banded_matches(
    row_seq: Sequence[Hashable], col_seq: Sequence[Hashable], min_matches: int
) -> int:
    """Return the longest common subsequence length, which is exact if it is at least ``min_matches``.

    Only the diagonals reachable by an alignment with that many matches are computed, so a smaller result
    is a lower bound. Each column of the band is encoded as a bit vector, with a zero for each row where
    the match count increases (Crochemore et al. 2001). The band shifts down by one row per column.
    """
    upper_diagonals = len(col_seq) - min_matches
    lower_diagonals = len(row_seq) - min_matches
    if min(upper_diagonals, lower_diagonals) < 0:
        return 0
    width = upper_diagonals + lower_diagonals + 1
    band_mask = (1 << width) - 1
    bottom_bit = 1 << (width - 1)
    bit_vector, num_matches = band_mask, 0

    # Map each symbol to a bit mask of the rows near the band that contain it, and the row of the lowest bit.
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    for row in range(len(col_seq) + lower_diagonals):
        top_row = row - width + 1
        if row < len(row_seq):
            mask, offset = symbol_masks.get(row_seq[row], (0, row))
            if offset < top_row:
                mask, offset = mask >> (top_row - offset), top_row
            symbol_masks[row_seq[row]] = (
                (mask | 1 << (row - offset), offset) if mask else (1, row)
            )
        if row >= lower_diagonals:
            mask, offset = symbol_masks.get(
                col_seq[row - lower_diagonals], (0, top_row)
            )
            match_bits = bit_vector & (
                mask << (offset - top_row)
                if offset >= top_row
                else mask >> (top_row - offset)
            )
            bit_vector = (
                (bit_vector + match_bits) | (bit_vector - match_bits)
            ) & band_mask
            num_matches += 1 - (bit_vector & 1)
            bit_vector = bit_vector >> 1 | bottom_bit
    return num_matches + width - bit_vector.bit_count()
