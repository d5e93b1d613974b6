"""Expressions over Spark ML vector columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_parts(vec: Column) -> Column:
    """``struct<size, indices, values>`` of a vector, dense or sparse.

    Reads the vector's own serialised form, so a sparse vector of 262144
    slots costs only its non-zero entries.
    """
    parsed = F.unwrap_udt(vec)
    dense = parsed["type"] == 1
    size = F.when(dense, F.size(parsed["values"])).otherwise(parsed["size"])
    indices = F.when(
        dense, F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    ).otherwise(parsed["indices"])
    return F.struct(size.alias("size"), indices.alias("indices"), parsed["values"].alias("values"))


def max_probability(probability: Column) -> Column:
    """Largest entry of a probability vector."""
    return F.array_max(vector_to_array(probability))
