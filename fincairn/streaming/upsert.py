"""A keyed table maintained by a stream: each micro-batch upserts the keys it changed.

Batch ``n`` writes its changed rows to ``batch=n`` under the table folder,
replacing that folder only, so replaying a batch after a failure rewrites the
same rows and nothing is applied twice.  Reading takes, per key, the row of
the newest batch.  Together with the stream's checkpoint (which replays
exactly the rows of an unfinished batch) this gives exactly-once results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.functions.names import quote

BATCH = "batch"


class UpsertTable:
    """A folder of per-batch upserts of a keyed table."""

    def __init__(self, path: str, key: str, columns: list[str] | None = None):
        self.path = path
        self.key = key
        self.columns = columns

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of one micro-batch (idempotent per batch id)."""
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH}={batch_id:012d}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, its row from the newest batch."""
        stored = spark.read.parquet(self.path)
        cols = self.columns or [c for c in stored.columns if c != BATCH]
        packed = F.struct(F.col(BATCH).cast("long").alias("__b"), *[F.col(quote(c)) for c in cols if c != self.key])
        newest = stored.groupBy(quote(self.key)).agg(F.max(packed).alias("__row"))
        return newest.select(*[F.col(quote(c)) if c == self.key else F.col("__row").getField(c).alias(c) for c in cols])


class AppendFolder:
    """A folder of per-batch appends; replaying a batch replaces that batch's rows only."""

    def __init__(self, path: str):
        self.path = path

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH}={batch_id:012d}"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(BATCH)
