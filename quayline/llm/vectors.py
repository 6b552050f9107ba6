"""Embedding vectors as whole numbers, and packed for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantised(vector: Column, scale: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` for every entry, as whole numbers; null where the
    vector is null or holds an entry that is null or not finite."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(known, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long")))


def same_length(vectors: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """The rows whose vector has the commonest length (the longest of several), how many
    there are, and that length. Null and empty vectors are left out."""
    vectors = vectors.where(F.size(vector) > 0)
    lengths = vectors.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    most = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    if most is None:
        return vectors, 0, 0
    return vectors.where(F.size(vector) == most["length"]), most["rows"], most["length"]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equally long rows as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
