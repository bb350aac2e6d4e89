"""Bounded Levenshtein distance check using the banded bit-vector algorithm (Hyyrö 2003)."""


def within_edits(one: str, other: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``.

    Only the diagonals of the distance matrix reachable within ``max_edits`` are computed, using bit parallelism:
    each column's band is stored as bit vectors of the positive and negative deltas from the row above.
    """
    distance = abs(len(one) - len(other))
    if distance > max_edits:
        return False
    one, other = _strip_common_prefix(one, other)
    one, other = _strip_common_prefix(one[::-1], other[::-1])

    band_mask = (1 << (2 * max_edits + 1)) - 1
    bottom_row_bit = 1 << (2 * max_edits)
    final_diagonal_bit = 1 << (max_edits + len(one) - len(other))
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character of ``one`` to the column where it last entered the band and its match mask at that column.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = match_masks.get(char, (column, 0))
        return mask >> (column - last_column)

    for column in range(-max_edits, len(other)):
        if column + max_edits < len(one):
            next_char = one[column + max_edits]
            match_masks[next_char] = (
                column,
                get_match_mask(next_char, column) | bottom_row_bit,
            )
        if column < 0:
            continue
        matches = get_match_mask(other[column], column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        vert_neg = diag_zero & horiz_pos
    return True


def _strip_common_prefix(one: str, other: str) -> tuple[str, str]:
    low, high = 0, min(len(one), len(other))
    while low < high:
        mid = (low + high + 1) // 2
        if one[low:mid] == other[low:mid]:
            low = mid
        else:
            high = mid - 1
    return one[low:], other[low:]
