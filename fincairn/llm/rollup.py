"""Token totals by source, language and tokenizer version that changes keep up to date.

A change inserts a document, deletes it, or revises its count.  Each becomes signed entries (minus the old
count, plus the new one), and totals are plain sums of signed entries, so the corpus is never counted again.
To find old counts, a batch looks its documents up among the entries, which hold a few numbers for each.

A batch is written under its name and counts once a marker file of that name exists.  The marker is made last
and at once, so a batch that broke off anywhere is as if it had never begun, and can be committed again.
Committing a name again that has a marker changes nothing.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ["source", "lang", "version"]
ENTRY = "doc_id string, source string, lang string, version string, docs bigint, tokens bigint"
TOTAL = "source string, lang string, version string, docs bigint, tokens bigint"


class TokenLedger:
    """Signed entries and their totals in ``folder``, which must be shared storage on a cluster."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.entries, self.totals_path, self.markers = spark, f"{folder}/entries", f"{folder}/totals", f"{folder}/commits"

    def _path(self, path: str):
        """A path and its file system."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def batches(self) -> list[str]:
        """The names of all committed batches, as they are written in paths."""
        path, files = self._path(self.markers)
        return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []

    def _read(self, folder: str, schema: str) -> DataFrame:
        """The rows of committed batches alone."""
        if not (done := self.batches()):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in done])

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply changes (doc_id, version, source, lang, n_tokens) once; false if the batch was there already.

        A null ``n_tokens`` deletes the document's count for that version.  Any other number sets it,
        whether the document is new or known, and its source and language with it.  Of repeated rows for
        one document and version the largest count holds.  Rows without doc_id or version are ignored.
        """
        name = quote(batch, safe="")
        if name in self.batches():
            return False
        keys = ["doc_id", "version"]
        new = (
            changes.where("doc_id is not null and version is not null")
            .select(F.col("doc_id").cast("string").alias("doc_id"), "version", "source", "lang", F.col("n_tokens").cast("long").alias("tokens"))
            .groupBy(*keys).agg(F.max_by(F.struct("source", "lang"), F.coalesce("tokens", F.lit(-1))).alias("group"), F.max("tokens").alias("tokens"))
            .select(*keys, "group.*", "tokens")
        )
        old = self._read(self.entries, ENTRY).join(new.select(*keys), keys, "left_semi").groupBy("doc_id", *GROUPS).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs <> 0")
        undo = old.select("doc_id", *GROUPS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
        signed = new.where("tokens is not null").select("doc_id", *GROUPS, F.lit(1).cast("long").alias("docs"), "tokens")
        path = f"{self.entries}/{name}"
        signed.unionByName(undo).write.mode("overwrite").parquet(path)
        sums = self.spark.read.schema(ENTRY).parquet(path).groupBy(*GROUPS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        sums.coalesce(1).write.mode("overwrite").parquet(f"{self.totals_path}/{name}")
        marker, files = self._path(f"{self.markers}/{name}")
        return files.createNewFile(marker)

    def totals(self) -> DataFrame:
        """(source, lang, version, n_docs, n_tokens) over all committed batches; groups without documents are left out."""
        return self._read(self.totals_path, TOTAL).groupBy(*GROUPS).agg(
            F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens")).where("n_docs <> 0")
