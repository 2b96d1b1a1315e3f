"""Small helpers for nested values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform
from pyspark.sql.types import DataType, StructField, StructType


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is referenced multiple times."""
    return transform(array(value), func)[0]
