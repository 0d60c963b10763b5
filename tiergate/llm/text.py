"""Column expressions for splitting text into words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression inside an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_at(word_array: Column, start: Column, width: int) -> list[Column]:
    """Return `width` words from index `start`, padded with nulls. Avoids `slice`, which would copy all words."""
    return [F.get(word_array, start + offset) for offset in range(width)]


def map_windows(word_array: Column, width: int, func: Callable[..., Column]) -> Column:
    """Apply `func` to each full sliding window of words. Shifted arrays avoid per-word index arithmetic."""
    n_windows = F.greatest(F.size(word_array) - width + 1, F.lit(0))

    def bind_shifted(*shifted: Column) -> Column:
        if len(shifted) < width:
            return let(
                F.slice(word_array, len(shifted) + 1, n_windows),
                lambda arr: bind_shifted(*shifted, arr),
            )
        return F.transform(
            shifted[0], lambda first, i: func(first, *[arr[i] for arr in shifted[1:]])
        )

    return bind_shifted()
