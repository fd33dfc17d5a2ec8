"""Missing-value checks that treat both NaN and null as missing."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from orderlift.functions.numbers import nan_to_null


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def col_nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column, replacing NaN with null if it has a floating-point type."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return nan_to_null(named(name)) if is_float else named(name)


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true where any of the columns is null or NaN."""
    return reduce(
        operator.or_, (col_nan_to_null(df, name).isNull() for name in columns)
    )
