"""Helpers for blocking predicate pushdown and checking whether a data type is sortable."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projection's expressions. It cannot
    inline a generator, so the expensive expression is wrapped in a single-row ``explode``.
    """
    return explode(array(expr))


def is_sortable(data_type: DataType) -> bool:
    """Return whether Spark can compare and sort the type, i.e. it contains no maps or variants."""
    if isinstance(data_type, StructType):
        return all(is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_sortable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
