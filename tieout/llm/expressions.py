"""Column expressions shared by several operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    transform,
    translate,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Return the string column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def sanitize_utf8(col_name: str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8, which Spark accepts but Python rejects, with U+FFFD."""
    return make_valid_utf8(null_to_empty(col_name))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result does not depend on the Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of ``pattern``. The default splits the text on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Aliasing the value in an earlier ``select`` is not enough: Spark may inline it into a lambda,
    where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    words: Column, window_size: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, position)`` to every window of ``window_size`` consecutive words. Positions are zero-based."""

    def map_windows(bound_words: Column) -> Column:
        first_words = F.slice(
            bound_words, 1, greatest(size(bound_words) - (window_size - 1), lit(0))
        )
        return transform(
            first_words,
            lambda first, pos: func(
                [first, *(bound_words[pos + i] for i in range(1, window_size))], pos
            ),
        )

    return bind_once(words, map_windows)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the columns, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal of the SQL type ``data_type`` in a single call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)
