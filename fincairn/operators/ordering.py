"""Row ids and gap-free row numbers without a single-partition sort.

Rows are range-partitioned and sorted within their partition, and the result is written to the shared
checkpoint folder with each row's partition and place.  A row's number is its place plus the number of rows
in earlier partitions: one small table, with a row for each partition.  Rows that tie in the ordering
columns are told apart by a hash of the whole row, so a frequent key spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.session import shared_dir

PLACE_BITS = 33


def unique_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id per row without any sort or shuffle (values have gaps)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def cumulative_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: str | None,
    name: str,
    start: int | float = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Running total of ``value`` (or of 1 per row when ``value`` is None) in ascending order, nulls first.

    The total includes the current row.  ``partitions`` defaults to the session's shuffle partitions.
    """
    shared_dir(df.sparkSession)
    keys = [*[F.col(quote(c)).asc_nulls_first() for c in order_by], F.xxhash64(*[F.col(quote(c)) for c in df.columns]).asc()]
    dealt = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    # The id holds the partition in its upper bits and the place within the sorted partition below.
    placed = dealt.sortWithinPartitions(*keys).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__id", PLACE_BITS)
    amount = F.lit(1) if value is None else F.col(quote(value))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy(part.alias("__part")).agg(F.sum(amount).alias("__sum"))
        .select("__part", (F.coalesce(F.sum("__sum").over(earlier), F.lit(0)) + F.lit(start)).alias("__before"))
    )
    if value is None:
        running = F.col("__id") - F.shiftleft(F.col("__part"), PLACE_BITS) + 1
    else:
        upto = Window.partitionBy("__part").orderBy("__id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = F.sum(amount).over(upto)
    joined = placed.withColumn("__part", part).join(F.broadcast(before), "__part")
    return joined.withColumn(name, F.col("__before") + running).select(*[quote(c) for c in df.columns if c != name], quote(name))


def consecutive_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_number",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ascending ``order_by``, nulls first.

    Rows equal in every ordering column are numbered in an order that depends on their other columns.
    """
    out = cumulative_sum(df, order_by, None, name, start - 1, partitions)
    return out.withColumn(name, F.col(name).cast("long"))


def unique_key_count(df: DataFrame, key: str) -> int | None:
    """The number of rows if no key is missing or repeated, else None."""
    rows, known, distinct = df.agg(F.count(F.lit(1)), F.count(quote(key)), F.count_distinct(quote(key))).first()
    return rows if rows == known == distinct else None


def number_by_key(df: DataFrame, key: str, name: str = "row_number") -> DataFrame:
    """As ``consecutive_row_number`` by one column; where no key is missing or repeated, only the keys are sorted."""
    keys = df.select(quote(key))
    if len(df.columns) == 1 or unique_key_count(keys, key) is None:
        return consecutive_row_number(df, [key], name)
    return df.join(consecutive_row_number(keys, [key], name), key).select(*[quote(c) for c in df.columns], quote(name))


def zip_with_index(df: DataFrame, order_by: Sequence[str], name: str = "idx") -> DataFrame:
    """Gap-free 0-based index in ascending ``order_by``."""
    return consecutive_row_number(df, order_by, name=name, start=0)


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by``: a distributed top-n, not a full sort."""
    return df.orderBy(*[F.col(quote(c)).asc_nulls_first() for c in order_by]).limit(n)
