"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def vector_matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    """``vectors`` with ``width`` components: zeros are added, or what is beyond is cut."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def stacked(parts: list[np.ndarray]) -> np.ndarray:
    """The rows of all ``parts``, as wide as the widest."""
    width = max(part.shape[1] for part in parts)
    return np.concatenate([widened(part, width) for part in parts])


def shard_count(df: DataFrame, rows: int, most_rows: int, least_rows: int) -> int:
    """Shards for ``rows`` rows: none with more than about ``most_rows``, and as many as tasks run at once unless they would be small."""
    return max(-(-rows // most_rows), min(df.sparkSession.sparkContext.defaultParallelism, rows // least_rows), 1)
