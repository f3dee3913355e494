"""Banded bit-parallel edit distance (Myers 1999, Hyyrö 2003) as an expression of built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.text import let

# The band of 2 * max_edits + 1 diagonals, and a carry, must fit a long.
MAX_SUPPORTED_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """The Levenshtein distance of two strings in code points, or `max_edits` + 1 if it is larger than `max_edits`."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")

    def characters(pair: Column) -> Column:
        return _make_pair(
            *(F.array_remove(F.split(pair[side], ""), "") for side in ("left", "right"))
        )

    differing = let(
        let(_make_pair(left, right), _strip_prefix_and_reverse),
        _strip_prefix_and_reverse,
    )
    return let(
        let(differing, characters),
        lambda pair: _banded_distance(pair["left"], pair["right"], max_edits),
    )


def _make_pair(left: Column, right: Column) -> Column:
    return F.struct(left.alias("left"), right.alias("right"))


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Cut off the common start, found by halving steps, and turn both around. Neither changes the distance."""
    sides = pair["left"], pair["right"]

    def advanced(start: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            F.substr(sides[0], start, step) == F.substr(sides[1], start, step),
            start + step,
        ).otherwise(start)

    powers = F.sequence(F.log2(F.length(sides[0]) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(
        powers,
        F.lit(1),
        advanced,
        lambda start: _make_pair(*(F.reverse(F.substr(s, start)) for s in sides)),
    )


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Walk the table of distances column by column, keeping only the band around its main diagonal.

    Bit b stands for the cell b - max_edits rows below that diagonal. `rises` and `falls` mark the cells that are
    one more or one less than the cell above, and `level` those equal to their upper left neighbour. `distance`
    follows the diagonal that ends in the table's last cell; it never falls, so the walk can idle once it is too large.
    """
    band = 2 ** (2 * max_edits + 1) - 1
    above = 2**max_edits - 1
    excess = F.size(rows) - F.size(columns)

    def state(column: Column, rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(
            column.alias("column"),
            rises.alias("rises"),
            falls.alias("falls"),
            distance.alias("distance"),
        )

    def next_column(last: Column, character: Column) -> Column:
        rises, falls = last["rises"], last["falls"]
        in_band = (
            F.get(rows, last["column"] + offset)
            for offset in range(-max_edits, max_edits + 1)
        )
        bits = (
            F.shiftleft(other.eqNullSafe(character).cast("long"), bit)
            for bit, other in enumerate(in_band)
        )
        equal = reduce(lambda lower, higher: lower.bitwiseOR(higher), bits)

        def level_cells(matches: Column) -> Column:
            carried = (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(matches).bitwiseOR(falls).bitwiseAND(band)

        def moved_on(level: Column) -> Column:
            grows = falls.bitwiseOR(level.bitwiseOR(rises).bitwiseXOR(band))
            shrinks = level.bitwiseAND(rises)
            below = F.shiftright(level, 1)
            return state(
                last["column"] + 1,
                shrinks.bitwiseOR(below.bitwiseOR(grows).bitwiseXOR(band)),
                below.bitwiseAND(grows),
                last["distance"] + 1 - F.getbit(level, excess + max_edits),
            )

        return F.when(last["distance"] > max_edits, last).otherwise(
            let(let(equal, level_cells), moved_on)
        )

    first = state(
        F.lit(0),
        F.lit(band - above).cast("long"),
        F.lit(above).cast("long"),
        F.abs(excess),
    )
    return F.least(
        F.aggregate(columns, first, next_column)["distance"], F.lit(max_edits + 1)
    )
