"""Hash expressions for comparing wide values without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

DIGEST_COLUMNS = ("digest_high", "digest_low")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 64-bit hash for pairwise row comparison (collision probability 2**-64)."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return xxhash64(*columns, *map(isnull, columns))


def digest(*columns: Column | str) -> list[Column]:
    """Return a 128-bit hash split across ``DIGEST_COLUMNS``.

    The collision risk is negligible even when grouping trillions of values.
    """
    return [
        fingerprint(lit(seed), *columns).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
