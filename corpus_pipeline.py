"""A training corpus from raw documents: one stage after the other, each reading what the last one wrote.

Run it on a folder that holds documents, labels and benchmark as Parquet:

    python corpus_pipeline.py /path/to/folder
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from fincairn.llm import bpe, contamination, lines, neardup, quality
from fincairn.session import fresh_path, local_session, shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality.resample(docs, good)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return lines.drop_frequent_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return neardup.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs, bpe.tokenizer_file())


STAGES = [
    ("keep good texts", keep_good_texts),
    ("drop frequent lines", drop_frequent_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark texts", drop_benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to the shared work folder."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = local_session(app="corpus-pipeline")
    print(run(session, sys.argv[1]).count(), "documents encoded")
