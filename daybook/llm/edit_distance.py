"""Bounded edit distance over code points, implemented as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * MAX_EDITS + 1 diagonals, plus a carry bit, must fit in a signed 64-bit integer.
MAX_EDITS = 30


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram flips the bit it hashes to.

    An edit removes at most two bigrams and adds at most two, so it flips at most four bits.
    """

    def compute_parity(characters: Column) -> Column:
        bits = F.transform(
            characters, lambda c, i: _bit_mask(F.hash(c, F.get(characters, i + 1)))
        )
        return F.aggregate(bits, _long_literal(0), lambda acc, bit: acc.bitwiseXOR(bit))

    return _let(F.split(text, ""), compute_parity)


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Prefilter on `bigram_parity` signatures. False only if the distance exceeds `max_edits`."""
    return F.bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two non-empty texts is at most `max_edits`.

    Only diagonals within `max_edits` of the main diagonal are computed. Their vertical deltas are
    stored in two bit vectors, `up` and `down`, updated once per character of `right` (Hyyrö, "A
    bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003). `edits`
    tracks the diagonal ending in the last cell. It never decreases, so updates are skipped once it
    exceeds the bound.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_mask = 2**max_edits - 1

    def check_distance(texts: Column) -> Column:
        length_diff = F.size(texts.rows) - F.size(texts.columns)

        def update_state(state: Column, col_index: Column) -> Column:
            match_mask = _bitwise_or(
                F.when(
                    F.get(texts.rows, col_index + (k - max_edits))
                    == texts.columns[col_index],
                    2**k,
                )
                .otherwise(0)
                .cast("bigint")
                for k in range(2 * max_edits + 1)
            )
            zero_delta = _let(
                match_mask,
                lambda mask: _zero_delta_diagonals(mask, state).bitwiseAND(band_mask),
            )
            new_state = _let(
                zero_delta,
                lambda bits: _next_state(
                    bits, state, length_diff + max_edits, band_mask
                ),
            )
            return F.when(state.edits > max_edits, state).otherwise(new_state)

        initial_state = _state_struct(
            _long_literal(band_mask - upper_mask),
            _long_literal(upper_mask),
            F.abs(length_diff),
        )
        col_indices = F.sequence(F.lit(0), F.size(texts.columns) - 1)
        return F.aggregate(col_indices, initial_state, update_state).edits <= max_edits

    char_arrays = F.struct(
        F.split(left, "").alias("rows"), F.split(right, "").alias("columns")
    )
    return _let(char_arrays, check_distance)


def _zero_delta_diagonals(match_mask: Column, state: Column) -> Column:
    """Return a bit mask of the diagonals whose distance does not increase in this matrix column."""
    carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
    return _bitwise_or([carry_bits, match_mask, state.down])


def _next_state(
    zero_delta: Column, state: Column, diagonal: Column, band_mask: int
) -> Column:
    horizontal_positive = state.down.bitwiseOR(
        F.bitwise_not(zero_delta.bitwiseOR(state.up))
    )
    shifted = F.shiftright(zero_delta, 1)
    up = zero_delta.bitwiseAND(state.up).bitwiseOR(
        F.bitwise_not(shifted.bitwiseOR(horizontal_positive))
    )
    edits = state.edits + 1 - F.bit_get(zero_delta, diagonal)
    return _state_struct(
        up.bitwiseAND(band_mask), shifted.bitwiseAND(horizontal_positive), edits
    )


def _state_struct(up: Column, down: Column, edits: Column) -> Column:
    return F.struct(up.alias("up"), down.alias("down"), edits.alias("edits"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _bitwise_or(masks) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long_literal(1), position)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
