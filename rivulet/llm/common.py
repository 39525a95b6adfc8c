"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: the separators of words.
BLANKS = " \t\n\x0b\f\r"


def word_total(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null counts 0."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return (F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.lit(0))
            .otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long"))


def unused_names(columns: list[str], *names: str) -> list[str]:
    """``names`` for helper columns, lengthened where a table has such a column (in any case) already."""
    taken = {c.lower() for c in columns}
    mark = "_"
    while any(mark + n in taken for n in names):
        mark += "_"
    return [mark + n for n in names]


def slices(values: list, limit: int = 1 << 20) -> Iterator[tuple[int, list]]:
    """Cut a list of texts (or nulls) into stretches of about ``limit`` characters, with their offsets."""
    start = size = 0
    for i, value in enumerate(values):
        size += len(value) if value else 0
        if size >= limit:
            yield start, values[start:i + 1]
            start, size = i + 1, 0
    if start < len(values):
        yield start, values[start:]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that nearby inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
