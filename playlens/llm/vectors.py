"""Vectors in tables as whole numbers, and as numpy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries are counted in steps of 1/64, so that sums and distances are exact.
STEPS = 64


def is_finite(vector: Column) -> Column:
    """False for a NULL vector and for one with a NULL, NaN or infinite entry."""
    top = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < top)), F.lit(False))


def in_steps(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, point: array<bigint>) of each row with a finite vector; a point counts steps, rounded down."""
    vector = F.col(vector_column).cast("array<double>")
    return (rows.where(is_finite(vector))
            .select(F.col(id_column).alias("id"), F.transform(vector, lambda c: F.floor(c * STEPS)).alias("point")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def by_width(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch, split by the length of their lists."""
    widths = pc.list_value_length(batch.column(column))
    for width in pc.unique(widths).to_pylist():
        yield width, batch.filter(pc.equal(widths, width))
