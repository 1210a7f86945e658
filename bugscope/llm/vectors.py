"""Steps shared by the jobs on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(vector: str) -> Column:
    """Whether a vector is there and holds no null, NaN or infinity."""
    return F.col(vector).isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_vectors(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``vector``: each component x of ``embedding`` as floor(256 * x).

    Vectors that are null, or hold a null, NaN or infinity, are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return rows.filter(is_sound("embedding")).select(*keep, whole.alias("vector"))


def of_width(rows: DataFrame, width: int) -> DataFrame:
    """Rows with every ``vector`` brought to ``width`` by zeros at its end."""
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", zeros))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of vectors of one width as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
