"""Vectors as whole numbers, many to a block, for exact products of large sets of them.

Components are multiplied by a scale and rounded down, so that inner products are whole numbers and
equal scores are truly equal. A product is exact while the squared length of the longest vector is
below 2**53; below 2**24 single precision is exact and used.

A vector takes part if it, its id and all its components are there and finite. Shorter vectors count
as if zeros followed. Of rows with one id, one takes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(column: pa.Array, width: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column take part, and those as rows of whole numbers (``width`` 0: the longest)."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    width = width or int(lengths.max(initial=0))
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(values)]] = False
    out = np.zeros((len(column), width))
    inside = usable[row]
    out[row[inside], place[inside]] = np.floor(values[inside] * scale)
    return usable, out[usable]


@dataclass
class Space:
    """What all vectors that take part have in common: components, greatest squared length, number."""

    width: int
    longest: float
    rows: int

    @property
    def stored(self) -> type:
        """The narrowest type that holds every component."""
        return np.int16 if self.longest < 1 << 30 else np.float64

    @property
    def exact(self) -> type:
        """The type in which products are exact."""
        return np.float32 if self.longest < 1 << 24 else np.float64

    def packed(self, vectors: np.ndarray) -> bytes:
        return np.ascontiguousarray(vectors, self.stored).tobytes()

    def unpacked(self, data: bytes) -> np.ndarray:
        if not self.width:
            raise ValueError("vectors without components have no bytes to count")
        return np.frombuffer(data, self.stored).reshape(-1, self.width).astype(self.exact)


def measure(rows: DataFrame, vector_col: str, scale: int = SCALE) -> Space:
    """One pass over all vectors."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, longest, n = 1, 0.0, 0
        for batch in batches:
            _, vectors = whole_vectors(batch.column(0), 0, scale)
            width, n = max(width, vectors.shape[1]), n + len(vectors)
            longest = max(longest, float((vectors**2).sum(axis=1).max(initial=0)))
        yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([longest]), pa.array([n])], names=["width", "longest", "n"])

    found = rows.select(vector_col).mapInArrow(look, "width int, longest double, n long").agg(
        F.max("width"), F.max("longest"), F.sum("n")).first()
    return Space(*found) if found[0] else Space(1, 0.0, 0)
