"""Array and vector helpers.

Feature values travel between ML stages as ``VectorUDT`` and leave jobs as
``array<double>``; these helpers convert between the two and do the small amount
of linear algebra that jobs need as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_vector(col: str | Column) -> Column:
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def to_array(col: str | Column) -> Column:
    return vector_to_array(F.col(col) if isinstance(col, str) else col, "float64")


def lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
    )


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def nearest_center(features: Column, centers: Column) -> Column:
    """Struct(dist, cluster) of the nearest of an array of struct(cluster, center), by squared distance.

    Ties go to the smaller cluster number because structs compare field by field.
    """
    return F.array_min(F.transform(
        centers, lambda c: F.struct(squared_distance(features, c["center"]).alias("dist"), c["cluster"].alias("cluster"))))


def cosine_transform(df: DataFrame, column: str, output: str, inverse: bool = False) -> DataFrame:
    """Add the orthonormal cosine transform (DCT-II) of a vector column, or the inverse one."""
    return DCT(inverse=inverse, inputCol=column, outputCol=output).transform(df)
