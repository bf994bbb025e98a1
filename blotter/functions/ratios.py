"""Ratio calculations for reports, where an empty count is represented as null, never zero."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, zeroifnull


def relative_change(current: Column, prior: Column) -> Column:
    """Return the growth rate: null without a prior count, -1 if only the current count is missing."""
    return try_divide(zeroifnull(current), prior) - 1
