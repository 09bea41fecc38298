"""Preparation of vector tables for the searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_release.runtime import materialize


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Write rows whose vector and components are all there and finite: ``row`` (a number), ``vec_id``,
    ``vector`` (doubles) and ``width``.

    The row number keeps rows with equal ids apart.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return materialize(
        rows.where(value.isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector"), F.size(value).alias("width")
        )
    )


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    rows = len(column)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.empty((0, 0))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of an array as lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))
