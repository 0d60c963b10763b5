"""Exact sets of integer ids, stored as bitmaps with 64 consecutive ids per word.

Grouping by `word` and aggregating with `bitmap_agg` replaces a `distinct` on the id. For dense ids,
such as those from a sequence, this shuffles up to 64 times fewer rows. It never shuffles more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word(id_column: str) -> Column:
    """Return the index of the bitmap word containing an id, or null for a null id."""
    return F.shiftright(id_column, 6).alias("word")


def id_bitmask(id_column: str) -> Column:
    """Return a bitmask with only this id's bit set within its word."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(id_column).bitwiseAND(63).cast("int"),
    )


def bitmap_agg(id_column: str) -> Column:
    """Aggregate the ids of one word into a bitmap."""
    return F.bit_or(id_bitmask(id_column))


def bitmap_difference(left: Column, right: Column) -> Column:
    """Return the bits of a word that are set in `left` but not `right`; a null `right` is treated as empty."""
    return left.bitwiseAND(F.bitwise_not(F.coalesce(right, F.lit(0))))
