"""Banded bit-parallel edit distance as a column expression."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bitwise_not,
    get,
    getbit,
    least,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from reelworks.llm.expressions import highest_bit, let, power_of_two


def banded_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_distance`` + 1.

    The common prefix and suffix are stripped first, which does not affect the distance.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError(
            f"a band fits in one machine word for 0 to 30 edits, not {max_distance}"
        )
    pair = array(left, right)
    for _ in range(2):
        pair = let(pair, _strip_common_prefix_and_reverse)
    char_arrays = transform(pair, lambda text: array_remove(split(text, ""), ""))
    distance = least(
        let(char_arrays, lambda arrays: _scan_band(arrays[0], arrays[1], max_distance)),
        lit(max_distance + 1),
    )
    return when(
        F.abs(F.length(left) - F.length(right)) <= max_distance, distance
    ).otherwise(max_distance + 1)


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    def extend_prefix(matched_length: Column, bit: Column) -> Column:
        candidate_length = (matched_length + power_of_two(bit)).cast("int")
        return when(
            F.left(pair[0], candidate_length) == F.left(pair[1], candidate_length),
            candidate_length,
        ).otherwise(matched_length)

    prefix_length = aggregate(
        sequence(highest_bit(F.length(pair[0])), lit(0), lit(-1)), lit(0), extend_prefix
    )
    return let(
        prefix_length,
        lambda length: transform(pair, lambda text: reverse(substr(text, length + 1))),
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _scan_band(row_chars: Column, column_chars: Column, max_distance: int) -> Column:
    """Run Myers' algorithm on a diagonal band of the dynamic programming matrix (Hyyrö, 2003).

    Bit k represents the cell k - ``max_distance`` rows below the main diagonal. The ``rises`` and
    ``falls`` bit vectors mark vertical deltas of +1 and -1 from the cell above (VP and VN).
    ``distance`` is tracked along the diagonal that ends in the last cell of the matrix.
    """
    band_mask = (1 << 2 * max_distance + 1) - 1
    above_diagonal_mask = (1 << max_distance) - 1
    length_diff = size(row_chars) - size(column_chars)

    def build_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
        )

    def build_match_mask(column_char: Column, column_index: Column) -> Column:
        band_chars = (
            get(row_chars, column_index + k - max_distance)
            for k in range(2 * max_distance + 1)
        )
        return _bitwise_or_all(
            *(
                when(row_char == column_char, 1 << k).otherwise(0).cast("long")
                for k, row_char in enumerate(band_chars)
            )
        )

    def advance_column(state: Column, match_mask: Column) -> Column:
        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                state.falls, bitwise_not(_bitwise_or_all(diagonal_zero, state.rises))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(state.rises)
            shifted_diagonal_zero = shiftright(diagonal_zero, 1)
            vertical_pos = _bitwise_or_all(
                horizontal_neg,
                bitwise_not(_bitwise_or_all(shifted_diagonal_zero, horizontal_pos)),
            ).bitwiseAND(band_mask)
            return build_state(
                vertical_pos,
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state.distance + 1 - getbit(diagonal_zero, max_distance + length_diff),
            )

        carry_mask = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return let(
            _bitwise_or_all(carry_mask, match_mask, state.falls).bitwiseAND(band_mask),
            compute_next_state,
        )

    initial_state = build_state(
        lit(band_mask - above_diagonal_mask).cast("long"),
        lit(above_diagonal_mask).cast("long"),
        F.abs(length_diff),
    )
    return aggregate(
        transform(column_chars, build_match_mask), initial_state, advance_column
    ).distance
