"""Banded bit-parallel edit distance as a Column expression.

See Myers, "A fast bit-vector algorithm for approximate string matching" (1999), and Hyyrö, "A
bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).

An alignment with at most k edits stays within k diagonals of the main diagonal. Within that band,
each column of the distance matrix is encoded as two bit vectors of vertical deltas: `up` marks rows
whose distance is one more than the row above, and `down` marks rows where it is one less. A few
bitwise operations compute the next column, with the band shifted down by one row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band plus one carry bit must fit in the positive range of a 64-bit integer.
MAX_EDITS = 30


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _bitwise_or_all(*bits: Column) -> Column:
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip two strings' common prefix or suffix, which does not affect their edit distance."""
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))
    powers = F.sequence(F.floor(F.log2(min_length + 1)), F.lit(0), F.lit(-1))
    strides = F.transform(powers, lambda power: F.pow(2, power).cast("int"))

    def extend_affix(affix_length: Column, stride: Column) -> Column:
        n = affix_length + stride
        is_common = (n <= min_length) & (
            take_affix(pair[0], n) == take_affix(pair[1], n)
        )
        return F.when(is_common, n).otherwise(affix_length)

    def strip_affix(affix_length: Column) -> Column:
        return F.transform(
            pair, lambda text: take_remainder(text, F.length(text) - affix_length)
        )

    return F.aggregate(strides, F.lit(0), extend_affix, strip_affix)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays; exact only up to `max_edits`."""
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_matrix_mask = (1 << max_edits) - 1
    final_diagonal = F.size(row_chars) - F.size(col_chars)

    def build_state(up: Column, down: Column, distance: Column) -> Column:
        return F.struct(
            up.cast("long").bitwiseAND(band_mask).alias("up"),
            down.cast("long").bitwiseAND(band_mask).alias("down"),
            distance.cast("int").alias("distance"),
        )

    def advance_column(state: Column, col_idx: Column) -> Column:
        up = state["up"]
        down = state["down"]
        distance = state["distance"]
        match_mask = sum(
            F.when(
                F.get(row_chars, col_idx + (bit - max_edits)) == col_chars[col_idx],
                1 << bit,
            ).otherwise(0)
            for bit in range(band_width)
        )

        def update_state(d0: Column) -> Column:
            """Compute the next state from `d0`, which marks rows whose diagonal delta is zero."""
            horizontal_up = _bitwise_or_all(
                down, F.bitwise_not(_bitwise_or_all(d0, up))
            )
            d0_shifted = F.shiftright(d0, 1)
            return build_state(
                _bitwise_or_all(
                    up.bitwiseAND(d0),
                    F.bitwise_not(_bitwise_or_all(d0_shifted, horizontal_up)),
                ),
                d0_shifted.bitwiseAND(horizontal_up),
                distance + 1 - F.bit_get(d0, final_diagonal + max_edits),
            )

        def compute_d0(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(up) + up).bitwiseXOR(up)
            return _bitwise_or_all(carry_bits, matches, down).bitwiseAND(band_mask)

        return F.when(distance > max_edits, state).otherwise(
            bind_once(bind_once(match_mask, compute_d0), update_state)
        )

    initial_state = build_state(
        F.lit(band_mask - above_matrix_mask),
        F.lit(above_matrix_mask),
        F.abs(final_diagonal),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(col_chars) - 1), initial_state, advance_column
    )["distance"]


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings, measured in code points.

    The result is null if the distance exceeds `max_edits` or either string is null.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    pair = bind_once(
        F.array(left, right), lambda texts: _strip_common_affix(texts, F.left, F.right)
    )
    pair = bind_once(pair, lambda texts: _strip_common_affix(texts, F.right, F.left))
    # Append a sentinel to both strings so neither is empty; this does not change the distance.
    char_arrays = F.transform(
        pair, lambda text: F.split(F.concat(text, F.lit(".")), "")
    )
    distance = bind_once(
        char_arrays, lambda arrays: _banded_distance(arrays[0], arrays[1], max_edits)
    )
    bounded_distance = bind_once(
        distance, lambda edits: F.when(edits <= max_edits, edits)
    )
    return F.when(left.isNotNull() & right.isNotNull(), bounded_distance)
