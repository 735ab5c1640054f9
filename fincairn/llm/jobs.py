"""Jobs that apply each operator of this package to the tables of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm import alignment, bpe, contamination, language, lines, mixing, neardup, neighbours, pages, passages, quality
from fincairn.session import fresh_path, shared_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a field fitted on documents that are not held out."""
    docs = _read(spark, folder, "documents")
    field = language.train_field(docs.where(~language.held_out()))
    found = language.label_languages(docs, field)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "shares")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity class of every document and its number of links."""
    return neardup.similarity_classes(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return passages.repeat_report(_read(spark, folder, "documents"))


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that many documents share."""
    return lines.line_report(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble those labelled good."""
    good = _read(spark, folder, "labels").where("quality = 1")
    return quality.selection_report(_read(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def stored_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, version, source, lang, n_tokens) of every document, written once so that several batches can draw on it."""
    docs = _read(spark, folder, "documents")
    # A document without an id is known by its row.
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")))
    counts = bpe.encode_texts(docs, vocabulary or bpe.tokenizer_file(), carry=("source", "lang")).select(
        key.alias("doc_id"), F.lit("byte_bpe_50k").alias("version"), "source", "lang", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    path = fresh_path(spark, "token-counts")
    counts.write.parquet(path)
    return spark.read.parquet(path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages.extract_pages(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return bpe.token_report(_read(spark, folder, "documents"), vocabulary or bpe.tokenizer_file())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = contamination.contamination_report(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "hits")


def matched_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of every document under two tokenizers match, and how usual the matches are."""
    found = alignment.align_texts(
        _read(spark, folder, "documents"), vocabulary or bpe.tokenizer_file(), model or bpe.tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with weights by source takes of every document."""
    return mixing.mixture_report(_read(spark, folder, "documents"))
