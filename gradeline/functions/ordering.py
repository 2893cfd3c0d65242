"""Order-aware aggregate expressions.

Raw tables carry no meaningful row order, so "first" and "latest" are made
explicit with an ordering column. Both aggregates are partial-aggregation
friendly: each task reduces its rows before the shuffle, so a very large
group never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: Column, order: Column) -> Column:
    """The value of the row with the smallest ``order`` among rows where
    ``value`` is not null; null when every value is null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def latest_non_null(value: Column, order: Column) -> Column:
    """The value of the row with the largest ``order`` among rows where
    ``value`` is not null; null when every value is null."""
    return F.max_by(value, F.when(value.isNotNull(), order))
