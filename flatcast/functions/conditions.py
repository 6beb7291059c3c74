"""Null checks across multiple columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that none of the given columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def first_null_name(cols_by_name: dict[str, Column]) -> Column:
    """Return the name of the first null column, or null if there is none."""
    return coalesce(*(when(col.isNull(), name) for name, col in cols_by_name.items()))
