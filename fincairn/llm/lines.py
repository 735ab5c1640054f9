"""Drop lines that many documents share, with built-in Spark functions only.

Each text is exploded into lines, a normalised key of each long line is hashed, the distinct documents
of each hash are counted, and the lines of frequent keys go, except in one keeper document.  Only
(document, position, hash) rows are shuffled for the counts; the texts meet their dropped positions
once, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SALTS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, UPPER.lower())


def frequent_line_positions(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """(id, positions): 0-based lines to drop, for the documents that lose any.

    A key is the line stripped of ASCII white space with A-Z in lower case.  Keys of ``min_chars`` code
    points or more that ``min_docs`` documents hold lose all their lines except in the document with
    the largest id.  Rows without an id take no part.
    """
    exploded = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.posexplode(_lines(F.col(text))).alias("position", "line"))
        .where(F.length("line") >= min_chars)
        .select("id", "position", _key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "position", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"))
    )
    # Documents are counted, not lines: one row for each (hash, document), reduced before the shuffle.
    frequent = (
        exploded.select("h1", "h2", "id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper")
    )
    # A line that a third of all documents hold is one key; its rows are dealt by document as well.
    spread = frequent.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        exploded.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(spread, ["h1", "h2", "salt"]).where(F.col("id") != F.col("keeper"))
        .groupBy("id").agg(F.collect_set("position").alias("positions"))
    )


def drop_frequent_lines(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with its columns as they are, but for frequent lines that are gone from the text.

    Null texts stay null unless a line is dropped, which they have none of; empty texts stay empty.
    """
    kept = _with_lines(docs, text, id_column, min_chars, min_docs)
    return kept.select(*[
        F.when(F.col("__drop").isNull(), F.col(f"`{c}`")).otherwise(F.array_join("__kept", "\n")).alias(c)
        if c == text else F.col(f"`{c}`") for c in docs.columns
    ])


def line_report(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Per document: id, lines before, lines dropped, and the SHA-256 of what stays."""
    slim = docs.select(id_column, text)
    return _with_lines(slim, text, id_column, min_chars, min_docs).select(
        id_column,
        F.size("__lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("__kept", "\n").cast("binary"), 256).alias("kept_sha256"),
    )


def _with_lines(docs: DataFrame, text: str, id_column: str, min_chars: int, min_docs: int) -> DataFrame:
    drops = frequent_line_positions(docs, text, id_column, min_chars, min_docs).select(
        F.col("id").alias("__id"), F.col("positions").alias("__drop"))
    joined = docs.join(drops, F.col(id_column) == F.col("__id"), "left").withColumn("__lines", _lines(F.col(text)))
    # array_except hashes its right side, so a document with many dropped lines stays linear.
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drop")),
        lambda at: F.get(F.col("__lines"), at),
    )
    return joined.withColumn("__kept", F.when(F.col("__drop").isNull(), F.col("__lines")).otherwise(kept))
