"""A bounded sample that depends on ids alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose ids have the smallest hashes.

    Rows far above the cut are left out first, so that not every partition offers ``limit`` rows.
    """
    place, total = F.xxhash64(id_column), rows.count()
    if total > 2 * limit:
        rows = rows.where(place < int(2**64 * (2 * limit / total)) - 2**63)
    return rows.orderBy(place, id_column).limit(limit)
